"""Remove lines that recur across documents, even when their names, numbers or dates vary.

Lines are parsed like log messages, using a fixed-depth parse tree (He, Zhu, Zheng and Lyu, 2017).
The first level is the token count and the following levels are the leading tokens. Within a leaf,
a token that is far less frequent than the rest of its line is treated as a variable field.

Templates come from aggregate counts rather than a sequential scan of each leaf. They are therefore
independent of row order, and a skewed leaf with a third of all lines does not land in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    exists,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.functions.columns import alias_columns
from tallyworks.llm.columns import (
    with_columns_evaluated_once,
    split_lines,
    pack_row,
    unpack_row,
    split_words,
)
from tallyworks.llm.hash_filter import might_contain
from tallyworks.workspace import Materializer, scratch_tables, stored

WILDCARD = "<*>"

# Numbers, dates, identifiers and addresses are variable fields regardless of their frequency.
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for a parse tree with ``leading_tokens`` levels below the token count.

    A template is recurring if it appears in at least ``min_documents`` documents. A token's support
    is the number of lines in its leaf with that token at the same position, counting each line once
    per document. A line's backbone is the highest support reached by a ``similarity`` fraction of
    its non-leading tokens. If the backbone is at least ``min_documents``, tokens with support below
    ``min_documents`` or below half the backbone are variable fields.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5

    def __post_init__(self):
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                "need leading_tokens >= 0, similarity in (0, 1], min_documents >= 2"
            )


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, zero-based ``line`` and ``template`` for each line with a
    recurring template. All-wildcard templates are too generic and are excluded."""
    lines = _lines(docs, tree)
    with scratch_tables(docs.sparkSession, "line-templates") as materialize:
        frequent_leaves = materialize(_find_recurring_keys(lines, "leaf", tree))
        candidates = materialize(
            lines.filter(might_contain(frequent_leaves, "leaf"))
            .join(frequent_leaves.hint("merge"), "leaf", "semi")
            .select(
                "doc_id",
                "text_hash",
                "line",
                "leaf",
                array_join(_mask_variable_tokens(split_words("content")), " ").alias(
                    "shape"
                ),
            )
        )
        shapes = materialize(
            candidates.groupBy("leaf", "shape").agg(
                _count_documents().alias("documents")
            )
        )
        templates = materialize(_extract_templates(shapes, tree, materialize))
        parsed = materialize(
            candidates.join(templates, "shape").select(
                "doc_id", "text_hash", "line", "template"
            )
        )
        return stored(
            parsed.join(
                materialize(_find_recurring_keys(parsed, "template", tree)),
                "template",
                "semi",
            )
        )


def remove_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove recurring lines from each row's ``text`` and add ``n_lines`` and ``n_removed_lines``.

    A recurring line is removed from every document, so deduplicate whole documents first. Text is
    split on line feeds. Blank lines and lines repeated within only one document are preserved. Rows
    with the same id, including null, count as one document. Null text stays null and has no lines.
    Input columns are passed through unless they share a name with an output column.
    """
    removals = find_recurring_lines(docs, tree).groupBy("doc_id", "text_hash")
    removals = removals.agg(collect_set("line").alias("removed"))
    join_condition = expr("row.doc_id <=> doc_id AND xxhash64(row.text) = text_hash")
    df = pack_row(docs).join(removals, join_condition, "left")
    df = with_columns_evaluated_once(df, lines=split_lines("row.text"))

    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return unpack_row(
        df,
        text=when(col("removed").isNull(), col("row.text")).otherwise(cleaned_text),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_removed_lines=coalesce(array_size("removed"), lit(0)).cast("long"),
    )


def _lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line with its location, ``content`` and ``leaf`` hash."""
    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    numbered_lines = posexplode(split_lines("text")).alias("line", "content")
    lines = texts.select("doc_id", "text_hash", numbered_lines)
    leaf_hash = xxhash64(
        size("tokens"), _mask_variable_tokens(F.slice("tokens", 1, tree.leading_tokens))
    )
    tokenized = with_columns_evaluated_once(
        lines, tokens=split_words("content")
    ).filter(size("tokens") > 0)
    return with_columns_evaluated_once(tokenized, leaf=leaf_hash).drop("tokens")


def _mask_variable_tokens(tokens: Column) -> Column:
    return transform(
        tokens, lambda t: when(t.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(t)
    )


def _count_documents() -> Column:
    return count_distinct(isnull("doc_id"), coalesce("doc_id", lit(0)))


def _find_recurring_keys(lines: DataFrame, key: str, tree: TemplateTree) -> DataFrame:
    doc_counts = lines.groupBy(key).agg(_count_documents().alias("documents"))
    return doc_counts.filter(col("documents") >= tree.min_documents).select(key)


def _extract_templates(
    shapes: DataFrame, tree: TemplateTree, materialize: Materializer
) -> DataFrame:
    """Derive the ``template`` for each ``shape`` (a line with regex-matched variables masked)."""
    shapes = with_columns_evaluated_once(
        shapes, key=xxhash64("shape"), tokens=split("shape", " ")
    )
    positional_tokens = (
        shapes.select(
            "key", "leaf", "documents", posexplode("tokens").alias("place", "token")
        )
        .filter(col("place") >= tree.leading_tokens)
        .select(
            "key",
            "documents",
            "place",
            xxhash64("leaf", "place", "token").alias("cell"),
        )
    )
    token_support = positional_tokens.groupBy("cell").agg(
        F.sum("documents").alias("support")
    )
    frequent_tokens = (
        positional_tokens.join(
            materialize(token_support.filter(col("support") >= tree.min_documents)),
            "cell",
        )
        .groupBy("key")
        .agg(sort_array(collect_list(struct("support", "place")), False).alias("cells"))
    )

    n_non_leading = size("tokens") - tree.leading_tokens
    n_required = ceil(n_non_leading * lit(tree.similarity).cast("decimal(7,6)")).cast(
        "int"
    )
    shapes = shapes.join(frequent_tokens, "key", "left")
    shapes = with_columns_evaluated_once(
        shapes, backbone=get("cells", n_required - 1).support
    )
    constant_positions = F.filter(
        "cells", lambda cell: 2 * cell.support >= col("backbone")
    ).place
    positions = sequence(lit(0), size("tokens") - 1)
    variable_positions = array_except(
        F.slice(positions, tree.leading_tokens + 1, size("tokens")), constant_positions
    )
    has_backbone = col("backbone").isNotNull()
    shapes = with_columns_evaluated_once(
        shapes, fields=when(has_backbone, variable_positions).otherwise(array())
    )

    # Merge by sorting: looking up every token in the fields array would be quadratic in line length.
    wildcards = transform(
        "fields", lambda pos: _build_positional_token(pos, lit(WILDCARD))
    )
    constant_tokens = transform(
        array_except(positions, "fields"),
        lambda pos: _build_positional_token(pos, col("tokens")[pos]),
    )
    shapes = with_columns_evaluated_once(
        shapes, template=sort_array(concat(wildcards, constant_tokens)).token
    )
    return shapes.filter(exists("template", lambda token: token != WILDCARD)).select(
        "shape", array_join("template", " ").alias("template")
    )


def _build_positional_token(position: Column, token: Column) -> Column:
    return struct(*alias_columns(place=position, token=token))
