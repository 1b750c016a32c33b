"""Link strings within edit distance 2, without approximation or pairwise comparison.

Two such strings first differ at a *branch point* of the prefix trie, and last differ at a branch
point of the trie of reversed strings. Only strings on a light (not the most common) branch generate
variants for the first edit, which happens at most log2(n) times per string among n strings. The
second edit is a wildcard in a blocking key, and all strings that share a key link to one leader.
Each string therefore produces at most O(length x log n) rows, however many strings are similar to
it, and most produce far fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.operators.skew import salted_join
from funnelscope.session import materialize

# Input is lowercase, so an uppercase letter is a safe wildcard for zero or one character.
_WILDCARD = "X"


def build_similarity_edges(texts: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) with the same connectivity as all pairs within edit distance 2.

    `texts` must be a materialized table of distinct, lowercase `text` values, each with a numeric
    `node` ID.
    """
    blocking_keys = materialize(build_blocking_keys(texts))
    leader = F.min(F.when(F.col("may_lead"), F.col("node")))
    blocks = blocking_keys.groupBy("pattern").agg(
        *alias_columns(leader=leader, n_texts=F.count("*"))
    )
    shared_blocks = blocks.filter(F.col("leader").isNotNull() & (F.col("n_texts") > 1))
    joined = salted_join(
        blocking_keys, shared_blocks, ["pattern"], "inner", spread_by="node"
    )
    return joined.select(*alias_columns(a="node", b="leader"))


def build_blocking_keys(texts: DataFrame) -> DataFrame:
    """Return rows of `node` and hashed blocking key (`pattern`).

    `may_lead` marks nodes that match every other node with that key and so can be its leader.
    """
    text = F.col("text")
    variant = F.col("variant")
    gap = F.col("gap")

    def build_first_edit_variants(branch_point: Column) -> Column:
        """Build variants matching the heavy branch, or another light branch also edited here."""

        def build_variant(
            replacement: Column, n_removed: int, may_lead: bool
        ) -> Column:
            prefix = F.concat(F.left(text, branch_point["place"]), replacement)
            edited_text = F.concat(
                prefix, F.substr(text, branch_point["place"] + n_removed + 1)
            )
            gap_bounds = {"fixed": F.length(prefix), "widest": F.lit(1)}
            return record(variant=edited_text, **gap_bounds, leads=F.lit(may_lead))

        wildcard_variants = [
            build_variant(F.lit(_WILDCARD), n_removed, True) for n_removed in (0, 1)
        ]
        heavy_variants = [
            build_variant(branch_point["main"], n_removed, False)
            for n_removed in (0, 1)
        ]
        return F.array(
            *wildcard_variants, *heavy_variants, build_variant(F.lit(""), 1, False)
        )

    unedited = record(variant=text, fixed=F.lit(0), widest=F.lit(2), leads=F.lit(True))
    variants = F.array_append(
        F.flatten(F.transform("turns", build_first_edit_variants)), unedited
    )
    prefix_length = F.length(variant) - F.col("ending") - gap
    key_parts = (
        F.left(variant, prefix_length),
        F.lit(_WILDCARD),
        F.right(variant, F.col("ending")),
    )
    may_lead = F.col("leads") & (gap <= 1)
    return (
        texts.join(_find_branch_points(texts), "node")
        .select("node", "endings", F.inline(variants))
        .withColumn("ending", F.explode("endings"))
        .withColumn("gap", F.explode(F.sequence(F.lit(0), "widest")))
        .filter(prefix_length >= F.col("fixed"))
        .select(
            "node",
            *alias_columns(pattern=F.md5(F.concat(*key_parts)), may_lead=may_lead),
        )
    )


def _find_branch_points(texts: DataFrame) -> DataFrame:
    """Return each node's branch points in the forward and reversed tries.

    `turns` lists the positions where its text takes a light branch, each with the heavy branch's
    character. `endings` lists the suffix lengths at which the reversed trie branches.
    """
    directed_text = F.col("read")
    position = F.col("place")
    is_reversed = F.col("is_reversed")
    directions = F.array(
        record(is_reversed=F.lit(False), read="text"),
        record(is_reversed=F.lit(True), read=F.reverse("text")),
    )
    trie_edge_cols = alias_columns(
        stem=F.xxhash64(is_reversed, F.left(directed_text, position)),
        branch=F.substr(directed_text, position + 1, F.lit(1)),
    )
    trie_edges = materialize(
        texts.select("node", F.inline(directions))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.length(directed_text))))
        .select("node", is_reversed, position, *trie_edge_cols)
    )
    branches = trie_edges.groupBy("stem", "branch").count().groupBy("stem")
    heavy_branch = F.max(F.struct("count", "branch"))["branch"]
    branch_points = branches.agg(
        *alias_columns(main=heavy_branch, n_branches=F.count("*"))
    ).filter(F.col("n_branches") > 1)
    is_light_branch = ~is_reversed & (F.col("branch") != F.col("main"))
    return (
        salted_join(trie_edges, branch_points, ["stem"], "inner", spread_by="node")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_light_branch, F.struct(position, "main"))).alias(
                "turns"
            ),
            F.collect_list(F.when(is_reversed, position)).alias("endings"),
        )
    )
