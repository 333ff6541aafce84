"""Bounded samples of labelled texts, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.storage import stored


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", per_class: int = 2500) -> DataFrame:
    """(label, text): up to ``per_class`` documents labelled 0 and as many labelled otherwise, as a stored table.

    The ids with the smallest hashes are chosen first and broadcast, so only chosen texts move.
    Rows without an id or label don't count; null texts are empty; of rows that share an id the
    smallest text is taken.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) != 0).alias("label"))
    chosen = [known.where(c).orderBy(F.xxhash64("id"), "id").limit(per_class) for c in (F.col("label"), ~F.col("label"))]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    drawn = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id")
    return stored(drawn.groupBy("id", "label").agg(F.min("text").alias("text")).select("label", "text"))
