"""Line deduplication: drop the lines whose template recurs across documents, such as menus, footers and bylines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.corpus import document_key
from trialtide.llm.expressions import bind_once, positions
from trialtide.llm.template_tree import (
    TemplateTreeConfig,
    mine_templates,
    parse_lines,
    pattern_id,
)
from trialtide.operators.joins import lookup_join
from trialtide.runtime import stored

MIN_TEXTS = 2


def drop_recurring_lines(
    docs: DataFrame,
    min_texts: int = MIN_TEXTS,
    keep_first: bool = True,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Remove lines from `text` whose template occurs in at least `min_texts` distinct texts. All rows are retained.

    Adds or replaces `dropped_lines` with the zero-based numbers of the removed lines. With `keep_first`, the text
    with the smallest id keeps these lines, so no content is removed from the corpus entirely. Identical texts,
    including duplicate rows, count once and produce identical output; use document-level deduplication for those.
    Lines are split on line feeds. Blank lines and lines that repeat only within one text are preserved, null texts
    stay null, and a text may become empty.
    """
    dropped = find_recurring_lines(docs, min_texts, keep_first, config)
    dropped_by_doc = dropped.groupBy("document").agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped_lines")
    )
    keyed_docs = docs.drop("dropped_lines").select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    joined = keyed_docs.join(stored(dropped_by_doc), "document", "left").select(
        "row.*", "dropped_lines"
    )

    def remove_lines(lines: Column) -> Column:
        keep_indices = F.array_except(positions(F.size(lines)), F.col("dropped_lines"))
        return F.array_join(F.transform(keep_indices, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.isnull("dropped_lines"), F.col("text")).otherwise(
        bind_once(F.split("text", "\n"), remove_lines)
    )
    return joined.withColumns(
        {"text": text, "dropped_lines": F.coalesce("dropped_lines", F.array())}
    )


def find_recurring_lines(
    docs: DataFrame, min_texts: int, keep_first: bool, config: TemplateTreeConfig
) -> DataFrame:
    """Return the `document`, `line_no` and `template` of each line to drop. Only line hashes are shuffled."""
    parsed = stored(parse_lines(docs, config).withColumn("pattern", pattern_id()))
    joined = lookup_join(
        parsed.drop("leaf", "fields"),
        mine_templates(parsed, config),
        ["pattern"],
        "left",
    )
    occurrences = stored(
        joined.select(
            "document", "line_no", F.coalesce("template", "pattern").alias("template")
        )
    )
    template_stats = occurrences.groupBy("template").agg(
        F.count_distinct("document.text_hash").alias("texts"),
        F.min("document")["text_hash"].alias("first_text"),
    )
    recurring = lookup_join(
        occurrences,
        stored(template_stats.filter(F.col("texts") >= min_texts)),
        ["template"],
    )
    if keep_first:
        recurring = recurring.filter(F.col("document.text_hash") != F.col("first_text"))
    return recurring.select("document", "line_no", "template")
