"""Chat conversations as training examples: one for each assistant turn, after all turns before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """No ``<|`` of a text stays before anything but a second bar, so it can't form a control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def expand(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(``id_col``, example, formatted, loss_start, loss_end, is_last): an example for each assistant turn.

    ``formatted`` holds all turns up to and with that reply, and only its text, the characters
    from ``loss_start`` (0-based) to before ``loss_end``, is trainable.  Turns after the last
    reply come in a closing example without a trainable part, so no turn is lost.  ``is_last``
    marks the example that holds the whole conversation.

    Turns are ordered by number, ties by role and text; repeated rows are turns of their own;
    null roles and texts count as empty; other columns are ignored.  A conversation's examples
    are as long as all its beginnings together, which is the nature of the format; each is a row
    of its own, made one after the other.
    """
    turns = (
        conversations.select(
            F.col(id_col).alias("id"),
            F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")).alias("t"),
        )
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )
    blocks = F.transform("turns", lambda t: F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END + "\n")))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda n: (F.get("turns", n - 1)["role"] == "assistant") | (n == F.size("turns")),
    )
    rows = turns.select("id", "turns", blocks.alias("blocks"), F.posexplode(ends).alias("example", "n"))
    reply = F.get("turns", F.col("n") - 1)
    formatted = F.array_join(F.slice("blocks", 1, F.col("n")), "")
    rows = rows.select("id", "example", formatted.alias("formatted"), reply.alias("reply"), (F.col("n") == F.size("turns")).alias("is_last"))
    trained = F.col("reply.role") == "assistant"
    until = F.char_length("formatted") - F.when(trained, len(END) + 1).otherwise(0)
    length = F.when(trained, F.char_length(escape(F.col("reply.text")))).otherwise(0)
    return rows.select(
        F.col("id").alias(id_col), "example", "formatted", (until - length).alias("loss_start"), until.alias("loss_end"), "is_last"
    )


def trained_text(examples: DataFrame) -> Column:
    """The text under an example's loss mask, as it was before formatting."""
    return unescape(F.substring(examples["formatted"], examples["loss_start"] + 1, examples["loss_end"] - examples["loss_start"]))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted example."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)
    body = F.transform(blocks, lambda b: F.substring(b, F.lit(len(START) + 1), F.char_length(b)))
    return F.transform(
        body,
        lambda b: F.struct(
            _unescape_role(F.substring_index(b, "\n", 1)).alias("role"),
            unescape(F.substring(b, F.instr(b, "\n") + 1, F.char_length(b))).alias("text"),
        ),
    )


def digests(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What each conversation's examples hold, read back from them: counts and SHA-256 of turns and trained text."""
    turns = F.when(F.col("is_last"), read_turns(F.col("formatted")))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    each = examples.select(
        F.col(id_col).alias("id"), "example", turns.alias("turns"), trained_text(examples).alias("loss"), F.char_length("formatted").alias("chars")
    ).select("id", "example", "loss", "chars", F.size("turns").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"))
    trained = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda e: e["loss"]), "")
    whole = each.groupBy("id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), trained.alias("trained"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    return whole.select(
        F.col("id").alias(id_col), "n_turns", "turns_sha256", F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
