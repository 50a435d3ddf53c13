"""Mine line templates with a fixed-depth parse tree, based on the Drain log parser (He et al., 2017).

Tokens containing a digit are masked as variables up front. Each line is routed to a leaf by its token count and
leading tokens. It is then merged into the leaf's most similar template, whose differing fields become wildcards,
or starts a new template.

The tree is never materialized: the leaf id serves as a shuffle key. Skewed leaves are salted into slices that are
mined separately, which reduces a template with a billion lines to one row per slice. The remaining rows are
regrouped so that similar rows are colocated, then mined again. If a row matches several templates in this second
pass, those templates are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.batches import (
    group_bounds,
    split_words,
    text_chunks,
    rebatch_by_group,
)
from trialtide.llm.components import connected_components
from trialtide.llm.corpus import document_key
from trialtide.llm.expressions import positions
from trialtide.llm.token_bytes import TokenBytes, mix64
from trialtide.operators.joins import lookup_join
from trialtide.runtime import stored

# Sentinel for a variable field. Field hashes are always odd, so they cannot collide with it.
WILDCARD = 0
BYTES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings.

    `similarity` is the minimum fraction of a template's leading tokens and fields that must stay constant. Each
    token after the leading tokens is one field, regardless of line length. `slice_lines` limits the size of a
    group processed by one task.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    slice_lines: int = 2_000

    def descend(
        self, token_hashes: np.ndarray, line_bounds: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each line's leaf id and hashed fields, given `token_hashes` delimited by `line_bounds`."""
        starts = line_bounds[:-1]
        sizes = np.diff(line_bounds)
        token_positions = (
            np.arange(len(token_hashes)) - np.repeat(starts, sizes)
        ).view(np.uint64)
        # The hash of a token range is the difference of two prefix sums.
        prefix_sums = np.cumulative_sum(
            mix64(token_hashes + token_positions), include_initial=True
        )
        n_leading = np.minimum(sizes, self.leading_tokens)
        leaf_ids = (
            prefix_sums[starts + n_leading]
            - prefix_sums[starts]
            + mix64(~sizes.view(np.uint64))
        )

        fields = token_hashes[token_positions >= self.leading_tokens]
        offsets = np.cumulative_sum(sizes - n_leading, include_initial=True)
        return leaf_ids.view(np.int64), pa.ListArray.from_arrays(
            offsets, (fields >> 32).astype(np.int32) | 1
        )

    def max_variables(self) -> Column:
        """Return the maximum number of wildcards allowed in a row's `fields`."""
        return F.floor(
            (F.size("fields") + self.leading_tokens) * (1 - self.similarity) + 1e-9
        ).cast("int")


def parse_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the `document`, `line_no`, `leaf` and hashed `fields` of every non-blank line."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_keys = batch["document"]
            for texts in text_chunks(batch["text"], BYTES_PER_CHUNK):
                yield from _parse_chunk(doc_keys, texts, config)
                doc_keys = doc_keys[len(texts) :]

    keyed_docs = docs.select(document_key().alias("document"), "text")
    key_type = keyed_docs.schema["document"].dataType.simpleString()
    return keyed_docs.mapInArrow(
        parse_batches,
        f"document {key_type}, line_no int, leaf bigint, fields array<int>",
    )


def _parse_chunk(
    doc_keys: pa.Array, texts: pa.Array, config: TemplateTreeConfig
) -> Iterator[pa.RecordBatch]:
    lines = pc.split_pattern(texts, "\n")
    tokens, token_line_indices = split_words(lines.flatten(), keep_case=True)
    if not len(tokens):
        return
    line_bounds = group_bounds(token_line_indices)
    non_blank_indices = token_line_indices[line_bounds[:-1]]
    text_no = pc.list_parent_indices(lines).to_numpy()[non_blank_indices]
    line_no = (non_blank_indices - lines.offsets.to_numpy()[text_no]).astype(np.int32)
    leaf_ids, fields = config.descend(_masked_hashes(tokens, line_bounds), line_bounds)
    yield pa.record_batch(
        {
            "document": doc_keys.take(text_no),
            "line_no": line_no,
            "leaf": leaf_ids,
            "fields": fields,
        }
    )


def _masked_hashes(tokens: pa.Array, line_bounds: np.ndarray) -> np.ndarray:
    """Hash each token, masking tokens that contain a digit unless every token in the line does."""
    token_bytes = TokenBytes.of(tokens)
    has_digit = token_bytes.has_digit()
    keep_literal = np.repeat(
        np.logical_and.reduceat(has_digit, line_bounds[:-1]), np.diff(line_bounds)
    )
    return np.where(has_digit & ~keep_literal, WILDCARD, token_bytes.hashes())


def pattern_id() -> Column:
    """Hash `leaf` and `fields` into the id of a parsed line or template."""
    return F.xxhash64("leaf", "fields")


def mine_templates(parsed: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Map each `pattern` in the parsed lines to its `template`, omitting patterns that map to themselves."""
    sizes = parsed.groupBy("leaf").agg(
        F.count("*").alias("lines"), F.count_distinct(pattern_id()).alias("patterns")
    )
    skewed_leaves = stored(
        sizes.filter(F.col("lines") > config.slice_lines).drop("lines")
    )
    lines = lookup_join(
        parsed.select("leaf", "fields"), skewed_leaves, ["leaf"], "left"
    )
    # Only skewed leaves need deduplication to fit in a group. The fields of other leaves are shuffled just once.
    lines = lines.filter(F.isnull("patterns")).unionByName(
        lines.filter(F.isnotnull("patterns")).distinct()
    )
    n_slices = F.coalesce(F.ceil(F.col("patterns") / config.slice_lines), F.lit(1))
    lines = lines.withColumns(
        {
            "group": F.xxhash64("leaf", F.pmod(pattern_id(), n_slices)),
            "sliced": n_slices > 1,
        }
    )
    mined = stored(_mine_group_templates(lines, config))
    mapping = stored(_matches(mined))

    sliced = mined.filter("sliced").select("leaf", "fields")
    if sliced.isEmpty():
        return mapping
    groups = _build_candidate_groups(
        stored(sliced.distinct().withColumn("pattern", pattern_id())), config
    )
    edges = _matches(
        _mine_group_templates(groups.withColumn("sliced", F.lit(False)), config)
    ).distinct()
    return stored(
        _compose_template_mappings(
            mapping, connected_components(edges).toDF("pattern", "template")
        )
    )


def _matches(mined: DataFrame) -> DataFrame:
    return mined.select("pattern", pattern_id().alias("template")).filter(
        "pattern != template"
    )


def _rare_cells(df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Emit blocking keys (`cell`) for enough of each `pattern`'s rarest fields that matching rows share a key.

    This is prefix filtering: if two rows agree on n fields, the rarest of those is not among the n - 1 most
    frequent in either row. The leaf counts as an extra field, for configurations where it alone implies a match.
    """
    min_overlap = F.greatest(F.size("fields") - config.max_variables(), F.lit(0)) + 1
    fields = df.select(
        "leaf",
        "pattern",
        min_overlap.alias("needed"),
        F.posexplode(F.array_append("fields", 1)),
    )
    constant_fields = fields.filter(F.col("col") != WILDCARD)
    cells = constant_fields.select(
        "pattern", "needed", F.xxhash64("leaf", "pos", "col").alias("cell")
    )
    shared_cells = lookup_join(
        cells, stored(cells.groupBy("cell").count().filter("count > 1")), ["cell"]
    )
    cells_by_frequency = F.sort_array(F.collect_list(F.struct("count", "cell")))["cell"]
    ranked = shared_cells.groupBy("pattern", "needed").agg(
        cells_by_frequency.alias("cells")
    )
    rarest_cells = F.slice(
        "cells", 1, F.greatest(F.size("cells") - F.col("needed") + 1, F.lit(0))
    )
    return ranked.select("pattern", F.explode(rarest_cells).alias("cell"))


def _build_candidate_groups(df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Replicate rows into groups of bounded size so that any two matching rows share a `group`.

    Each cell is salted into slices of half the group size, and every pair of its slices forms a group.
    """
    cells = stored(_rare_cells(df, config))
    n_slices = F.greatest(F.ceil(2 * F.col("count") / config.slice_lines), F.lit(2))
    slice_counts = (
        cells.groupBy("cell")
        .count()
        .filter("count > 1")
        .select("cell", n_slices.alias("slices"))
    )
    candidates = lookup_join(cells, stored(slice_counts), ["cell"]).join(df, "pattern")
    salt = F.pmod("pattern", "slices")
    other_salt = F.col("other")
    replicated = candidates.withColumn(
        "other", F.explode(positions(F.col("slices")))
    ).filter(salt != other_salt)
    return replicated.withColumn(
        "group",
        F.xxhash64("cell", F.least(salt, other_salt), F.greatest(salt, other_salt)),
    )


def _compose_template_mappings(
    first_pass: DataFrame, second_pass: DataFrame
) -> DataFrame:
    """Compose two successive pattern-to-template mappings."""
    remapped = lookup_join(
        first_pass, second_pass.toDF("template", "wider"), ["template"], "left"
    )
    remapped = remapped.select(
        "pattern", F.coalesce("wider", "template").alias("template")
    )
    return remapped.unionByName(second_pass.join(first_pass, "pattern", "left_anti"))


def _mine_group_templates(df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Mine templates within each `group` and return the rows that were generalized or are marked `sliced`.

    Each output row has its original `pattern` and its template's `fields`.
    """
    projected = df.select(
        "leaf",
        "fields",
        "group",
        "sliced",
        pattern_id().alias("pattern"),
        config.max_variables().alias("max_variables"),
    )
    sorted_df = projected.repartition("group").sortWithinPartitions("group", "pattern")
    return sorted_df.mapInArrow(_mine_batches, sorted_df.schema).drop(
        "group", "max_variables"
    )


def _mine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_group(batches, "group"):
        batch = rows.take(
            np.union1d(
                *(group_bounds(rows[key].to_numpy()) for key in ("group", "pattern"))
            )[:-1]
        )
        lines = batch["fields"]
        max_variables = batch["max_variables"].to_numpy()
        offsets = lines.offsets.to_numpy() - lines.offsets[0].as_py()
        fields = np.array(lines.flatten())
        keep_mask = np.array(batch["sliced"])
        bounds = np.union1d(
            group_bounds(batch["group"].to_numpy()), group_bounds(np.diff(offsets))
        )
        for group_idx in np.flatnonzero(np.diff(bounds) > 1):
            start, stop = bounds[group_idx : group_idx + 2]
            group_fields = fields[offsets[start] : offsets[stop]].reshape(
                stop - start, -1
            )
            templates = assign_templates(group_fields, max_variables[start])
            keep_mask[start:stop] |= (templates != group_fields).any(axis=1)
            group_fields[...] = templates
        templates = pa.ListArray.from_arrays(offsets, fields, lines.type)
        yield batch.set_column(
            batch.schema.get_field_index("fields"), "fields", templates
        ).filter(keep_mask)


def assign_templates(lines: np.ndarray, max_variables: int) -> np.ndarray:
    """Greedily cluster a leaf's lines and return each line's final template. The result depends on input order."""
    templates = lines.copy()
    assignments = np.zeros(len(lines), np.intp)
    n_templates = 1
    for line_idx, line in enumerate(lines[1:], 1):
        field_matches = (templates[:n_templates] == line) & (line != WILDCARD)
        scores = field_matches.sum(axis=1)
        best_idx = scores.argmax()
        if len(line) - scores[best_idx] <= max_variables:
            templates[best_idx, ~field_matches[best_idx]] = WILDCARD
        else:
            best_idx = n_templates
            n_templates = n_templates + 1
            templates[best_idx] = line
        assignments[line_idx] = best_idx
    return templates[assignments]
