"""Resolve word spans to text. Mixing and packing plan using only word counts and join the texts in at the end."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.corpus import deduplicate_by_document_key
from trialtide.llm.expressions import bind_once

_WORD_WITH_SPACING = r"\G\s*\S+\s*"


def with_span_texts(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each span's `text`: `words` words starting at zero-based `first_word` in a `document` of `size` words.

    Whitespace is preserved, so concatenating a document's consecutive spans reproduces its text. Each text is
    shuffled once and split once, regardless of its number of spans.
    """
    bounds = F.struct("first_word", "words").alias("bounds")
    doc_spans = spans.groupBy("document", "size").agg(
        F.collect_set(bounds).alias("wanted")
    )

    def slice_spans(words: Column) -> Column:
        return F.transform(
            "wanted",
            lambda span: F.array_join(
                F.slice(words, span.first_word + 1, span.words), ""
            ),
        )

    is_unsplit = F.forall("wanted", lambda span: span.words == F.col("size"))
    words = F.regexp_extract_all("row.text", F.lit(_WORD_WITH_SPACING), 0)
    texts = F.when(is_unsplit, F.array("row.text")).otherwise(
        bind_once(words, slice_spans)
    )
    slices = (
        deduplicate_by_document_key(docs.select("doc_id", "text"))
        .join(doc_spans, "document")
        .withColumn("text", texts)
    )
    slices = slices.select("document", F.inline(F.arrays_zip("wanted", "text"))).toDF(
        "of", "bounds", "text"
    )
    # Using `between` keeps the bounds out of the equi-join key, so the texts can stay partitioned by document.
    join_condition = (F.col("document") == F.col("of")) & F.col("bounds").between(
        bounds, bounds
    )
    return spans.join(slices, join_condition).drop("of", "bounds")
