"""Column layout of the viewing profile and the two scoring axes.

Every operator takes its column lists from here, so the same code runs on the
88-column delivery and on narrower test frames.  The lists below are the
profile's published layout and must keep this order: positional readers and
the genre feature vector both depend on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Grouping key of a profile delivery and of every per-quarter report.
GROUP_KEYS = ("marketplace_id", "period_end")
CUSTOMER_KEY = ("marketplace_id", "period_end", "customer_id")

# Time-of-day, content, payment and device breakdowns, profile positions 5-16.
HABIT_MINUTES = (
    "minutes_weekday_sleep",
    "minutes_weekday_morning",
    "minutes_weekday_afternoon",
    "minutes_weekday_night",
    "minutes_weekend",
    "minutes_tv",
    "minutes_movie",
    "minutes_SVOD",
    "minutes_TVOD",
    "minutes_living_room",
    "minutes_mobile",
    "minutes_web",
)

# Award and rating measures, profile positions 17-19.
RATING_COLUMNS = ("avg_awards", "avg_ratings", "freq_ratings")

# The 55 genre and theme columns, profile positions 20-74, in profile order.
GENRES = (
    "action", "adult", "adventure", "animation", "biography", "comedy", "crime",
    "documentary", "drama", "family", "fantasy", "game_show", "history", "horror",
    "music", "musical", "mystery", "news", "reality_tv", "romance", "sci_fi",
    "short", "sport", "talk_show", "thriller", "war", "western", "caper", "soap",
    "anthology", "world_creation", "african_american", "middle_east", "lgbt",
    "female_lead", "dystopia", "anime", "legal", "police", "psychological",
    "political", "satire", "disaster", "dark_humor", "spy", "superhero", "dark",
    "supernatural", "big_city", "based_on_lit", "outer_space", "based_on_true",
    "young_adults", "period_1900s", "period_before_1900",
)

# Audio-language minutes, profile positions 75-85.
AUDIO_LANGUAGES = (
    "english", "french", "spanish", "german", "japanese", "hindi", "telugu",
    "tamil", "italian", "portuguese", "unknown",
)
AUDIO_MINUTES = tuple(f"minutes_{lang}_audio" for lang in AUDIO_LANGUAGES)

# The 88 positional columns of a delivered profile file.
PROFILE_COLUMNS = (
    ("customer_id", "encrypted_customer_id", "minutes_viewed", "titles_viewed")
    + HABIT_MINUTES
    + RATING_COLUMNS
    + GENRES
    + AUDIO_MINUTES
    + ("days_since_first_stream", "distinct_streaming_days", "minutes_per_day")
)

_INT_COLUMNS = {"titles_viewed", "distinct_streaming_days"}


def _profile_type(name: str) -> T.DataType:
    if name == "customer_id":
        return T.LongType()
    if name == "encrypted_customer_id":
        return T.StringType()
    if name in _INT_COLUMNS:
        return T.IntegerType()
    return T.DoubleType()


PROFILE_SCHEMA = T.StructType(
    [T.StructField(c, _profile_type(c), True) for c in PROFILE_COLUMNS]
)

# Delivery metadata carried next to the 88 columns in the stored table.
DELIVERY_COLUMNS = ("marketplace_id", "country_code", "period_end", "loaded_at")

# Numeric profile columns: everything but the two customer identifiers.
NUMERIC_PROFILE_COLUMNS = PROFILE_COLUMNS[2:]

# Derived active-day rate (distinct viewing days / days since first viewing).
RATE = "days_active_rate"

# Minute breakdowns turned into percentages of minutes_viewed (78 columns).
SHARE_COLUMNS = HABIT_MINUTES + GENRES + AUDIO_MINUTES

# Skewed engagement measures that get ln(x + 0.001).
LOG_COLUMNS = (
    "minutes_viewed",
    "titles_viewed",
    "freq_ratings",
    "minutes_per_day",
    "distinct_streaming_days",
    RATE,
)

# Measures min-max rescaled against the high cohort's range.
RESCALE_COLUMNS = LOG_COLUMNS + ("avg_awards", "avg_ratings")

# The 18 habit-axis features, in the order of the habit centroid table.
HABIT_FEATURES = (
    "titles_viewed",
    "minutes_per_day",
    RATE,
    "minutes_weekday_morning",
    "minutes_weekday_afternoon",
    "minutes_weekday_night",
    "minutes_weekday_sleep",
    "minutes_weekend",
    "minutes_living_room",
    "minutes_mobile",
    "minutes_web",
    "minutes_tv",
    "minutes_movie",
    "minutes_SVOD",
    "minutes_TVOD",
    "freq_ratings",
    "avg_ratings",
    "avg_awards",
)

# Nine dashboard metrics: raw minutes and titles, active-day rate, six shares (0-1).
DASHBOARD_SHARES = (
    "minutes_weekday_night",
    "minutes_weekend",
    "minutes_tv",
    "minutes_movie",
    "minutes_SVOD",
    "minutes_TVOD",
)
DASHBOARD_METRICS = ("minutes_viewed", "titles_viewed", RATE) + DASHBOARD_SHARES

# Display labels of the dashboard metrics, in the order above.
DASHBOARD_LABELS = (
    "Minutes",
    "Titles",
    "% Active Days",
    "% Minutes Weekday Night",
    "% Minutes Weekend",
    "% Minutes TV",
    "% Minutes Movie",
    "% Minutes SVOD",
    "% Minutes TVOD",
)

# Metrics of the rollup profile report: 81 per axis.
PROFILE_REPORT_METRICS = ("minutes_viewed", "titles_viewed", RATE) + SHARE_COLUMNS

# Schema of a label snapshot, in its positional file order.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("marketplace_id", T.IntegerType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("segment_genre_id", T.IntegerType()),
        T.StructField("segment_habit_id", T.IntegerType()),
        T.StructField("is_high_streamer", T.IntegerType()),
        T.StructField("genre_prototypical_quartile", T.IntegerType()),
        T.StructField("habit_prototypical_quartile", T.IntegerType()),
        T.StructField("period_end", T.DateType()),
    ]
)
SNAPSHOT_COLUMNS = tuple(f.name for f in SNAPSHOT_SCHEMA.fields)


@dataclass(frozen=True)
class Axis:
    """A scoring axis: its name, feature columns and centroid table."""

    name: str
    features: tuple[str, ...]
    segment_column: str
    quartile_column: str


GENRE_AXIS = Axis("genre", GENRES, "segment_genre_id", "genre_prototypical_quartile")
HABIT_AXIS = Axis("habit", HABIT_FEATURES, "segment_habit_id", "habit_prototypical_quartile")
AXES = (GENRE_AXIS, HABIT_AXIS)


@dataclass(frozen=True)
class PrepSpec:
    """Settings of feature preparation; the defaults are the project's."""

    max_minutes_per_day: float = 600.0
    max_titles: float = 1000.0
    log_offset: float = 0.001
    rescale_low: float = 0.0
    rescale_high: float = 100.0
    zero_fill: tuple[str, ...] = ("avg_awards", "freq_ratings")
    mean_fill: tuple[str, ...] = ("avg_ratings",)
    share_columns: tuple[str, ...] = SHARE_COLUMNS
    log_columns: tuple[str, ...] = LOG_COLUMNS
    rescale_columns: tuple[str, ...] = RESCALE_COLUMNS
    completeness_columns: tuple[str, ...] = PROFILE_COLUMNS + (RATE,)
    exact_medians: bool = True


DEFAULT_PREP = PrepSpec()

# Refresh cadence: every 3 months over 3 years of history.
REFRESH_MONTHS = 3
HISTORY_YEARS = 3
