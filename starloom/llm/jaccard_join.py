"""An exact Jaccard self-join on word shingles, with adaptive multi-match prefixes.

With all sets in one order, rarest shingle first, two similar sets share a token in their prefixes.
If the prefixes are longer by m - 1 tokens, they share at least m. Each document takes the m with
the least estimated cost, as in Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012), and
only pairs with enough matches are verified.

Words lie between ASCII white space, with A to Z in lower case. A text with too few words is one
shingle. A null or wordless text is linked with nothing, and neither is an id whose rows have
different sets; its ``n_shingles`` is the greatest. Repeated rows are one document, and rows without
an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from starloom.functions.columns import sum_counts
from starloom.llm import arrays
from starloom.llm.findings import anti_join_ids
from starloom.llm.parcels import Buckets
from starloom.llm.shingles import (
    group_equal_sets,
    find_shared_tokens,
    estimate_token_frequencies,
)
from starloom.llm.tasks import Arrays, select_id_and_text
from starloom.model import Store
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.sources.filesystem import materialize, scratch

_POSTING_COLUMNS = ("doc_id", "size", "matches", "remaining")
# Verifying so many tokens of a pair costs about as much as counting one match.
_TOKENS_PER_MATCH = 16
# With no more comparisons than this left per posting, they are all made.
_COMPARISONS_PER_POSTING = 64


@dataclass(frozen=True)
class SimilarityRule:
    """Documents link if their shingles of ``shingle_words`` words agree to ``percent`` or more.

    The other fields never change a result: a prefix may ask for up to ``most_matches``, and a
    shingle of about ``crowded_docs`` documents is too frequent to be counted in one task.
    """

    percent: int = 80
    shingle_words: int = 5
    most_matches: int = 6
    crowded_docs: int = 50_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be a percentage above 0")

    def is_enough(self, overlap: Column, both_sizes: Column) -> Column:
        return 100 * overlap >= self.percent * (both_sizes - overlap)


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    *,
    store: Store = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Every link between different sets, and the documents that each set stands for.

    A link has the representatives ``doc_id`` and a smaller ``other_id``, and their ``similarity``.
    A member has ``doc_id``, ``n_shingles`` and ``representative``. The links of many near copies
    are inherently quadratic; ``near_duplicate_classes`` does without most of them.
    """
    with scratch(docs.sparkSession) as keep:
        members = store(group_equal_sets(docs, rule.shingle_words, keep))
        sets = keep(_build_ordered_sets(docs, members, rule, keep))
        postings = _build_postings(sets)
        met = _join_postings(postings, postings).where(
            col("doc_id") > col("other.doc_id")
        )
        return store(_verified(met, sets, rule, keep)), members


def cluster_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    *,
    store: Store = materialize,
) -> DataFrame:
    """Each ``doc_id``, its ``n_shingles``, and the least id that links reach as ``component_id``.

    The classes are exactly those of all links, but documents that are already connected are not
    compared again. So a large group of near copies costs about one comparison per member.
    """
    with scratch(docs.sparkSession) as keep:
        members = keep(group_equal_sets(docs, rule.shingle_words, keep))
        parents = _find_components(
            keep(_build_ordered_sets(docs, members, rule, keep)), rule, keep
        )
        nodes = members.withColumn("node", coalesce("representative", "doc_id"))
        placed = lookup(nodes, parents, ["node"], "left")
        component = coalesce("parent", "node").alias("component_id")
        return store(placed.select("doc_id", "n_shingles", component))


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    *,
    store: Store = materialize,
) -> DataFrame:
    """The rows, unchanged, of the document with the least id in each class."""
    with scratch(docs.sparkSession) as keep:
        classes = cluster_near_duplicates(docs, rule, store=keep)
        dropped = store(
            classes.where(col("doc_id") != col("component_id")).select("doc_id")
        )
    return anti_join_ids(docs, dropped)


def choose_required_matches(
    frequencies: np.ndarray, overlap: int, most_matches: int
) -> int:
    """How many matches a set should ask for, given the frequencies of its shared tokens in order.

    The cost is estimated for partners that need this ``overlap``. Each posting of a prefix token is
    one match to count. At most one in m of them completes a candidate that needs m, and a candidate
    costs a comparison of the sets.
    """
    matches = np.arange(1, most_matches + 1)
    lengths = len(frequencies) - overlap + matches
    postings = np.append(0, np.cumsum(frequencies - 1)).take(lengths, mode="clip")
    costs = postings + postings / matches * len(frequencies) / _TOKENS_PER_MATCH
    return int(matches[costs.argmin()])


def _build_ordered_sets(
    docs: DataFrame, members: DataFrame, rule: SimilarityRule, store: Store
) -> DataFrame:
    """The representatives that share enough ``tokens`` for a link, with their chosen prefixes."""
    represents = col("doc_id").eqNullSafe(col("representative"))
    distinct = anti_join_ids(
        select_id_and_text(docs), store(members.where(~represents).select("doc_id"))
    )
    buckets = Buckets.for_records(
        members.agg(sum_counts("n_shingles", represents)).first()[0]
    )

    def choose_prefixes(_: int, records: np.ndarray) -> Iterator[Arrays]:
        tokens, doc_ids, sizes = records.take(arrays.stable_argsort(records[1]), axis=1)
        rows = []
        for start, end in pairwise(arrays.run_offsets(doc_ids).tolist()):
            size = int(sizes[start])
            least_overlap = -(-size * rule.percent // 100)
            if end - start >= least_overlap:
                own = np.sort(tokens[start:end])
                # Most partners are about as large, and so need more than the least overlap.
                usual_overlap = -(-2 * size * rule.percent // (100 + rule.percent))
                most_matches = min(rule.most_matches, least_overlap)
                matches = choose_required_matches(
                    estimate_token_frequencies(own), usual_overlap, most_matches
                )
                prefix = len(own) - least_overlap + matches
                rows.append((doc_ids[start], size, matches, prefix, own))
        if rows:
            yield list(map(list, zip(*rows)))

    parcels = find_shared_tokens(
        distinct, rule.shingle_words, buckets, rule.crowded_docs
    )
    schema = "doc_id bigint, size bigint, matches int, prefix int, tokens array<bigint>"
    return buckets.reduce(parcels, choose_prefixes, schema)


def _build_postings(sets: DataFrame) -> DataFrame:
    """Each prefix ``token``, with the number of tokens ``remaining`` after it in its set."""
    prefix = posexplode(F.slice("tokens", 1, col("prefix"))).alias("place", "token")
    postings = sets.withColumn("last", F.size("tokens") - 1).select("*", prefix)
    postings = postings.withColumn("remaining", col("last") - col("place"))
    return postings.select("token", *_POSTING_COLUMNS)


def _join_postings(postings: DataFrame, others: DataFrame) -> DataFrame:
    """Each posting with every ``other`` one of its token."""
    packed = others.select(
        "token", struct(*others.drop("token").columns).alias("other")
    )
    return lookup(postings, packed, ["token"])


def _verified(
    met: DataFrame, sets: DataFrame, rule: SimilarityRule, store: Store
) -> DataFrame:
    """The pairs that met in enough prefix tokens, and whose whole sets then prove similar."""
    needed = least("matches", "other.matches")
    sizes = col("size") + col("other.size")
    # The first matches of a similar pair leave enough tokens after them for the rest.
    reachable = least(
        least("remaining", "other.remaining") + needed, "size", "other.size"
    )
    # Two documents may meet in either order, depending on the token.
    ends = ("doc_id", "other.doc_id")
    pair = (greatest(*ends).alias("doc_id"), least(*ends).alias("other_id"))
    candidates = store(
        met.where(rule.is_enough(reachable, sizes))
        .groupBy(*pair, sizes.alias("sizes"))
        .agg((F.count("*") >= F.min(needed)).alias("qualifies"))
        .where("qualifies")
    )
    other_sets = sets.select(
        col("doc_id").alias("other_id"), col("tokens").alias("theirs")
    )
    paired = lookup(candidates, other_sets, ["other_id"])
    overlap = F.size(array_intersect("tokens", "theirs")).cast("bigint")
    return (
        lookup(
            paired, sets.select("doc_id", "tokens"), ["doc_id"], keys_from=candidates
        )
        # As a generator, the overlap is computed once instead of once for each use.
        .select("doc_id", "other_id", "sizes", explode(array(overlap)).alias("overlap"))
        .where(rule.is_enough(col("overlap"), col("sizes")))
        .selectExpr("doc_id", "other_id", "overlap / (sizes - overlap) AS similarity")
    )


def _find_components(sets: DataFrame, rule: SimilarityRule, store: Store) -> DataFrame:
    """Each linked ``node`` but the least of its component, with that one as ``parent``.

    Postings first meet one pivot per token, which connects dense groups at linear cost. The first
    pivot has the fewest rarer tokens, as the original of near copies does. When more pivots no
    longer pay, every pair that is still in different components meets, so that no link is missed.
    """
    postings = _build_postings(sets)
    parents = None
    left_before = None
    preference = (col("size") - col("remaining") - 1) / col("size")
    for attempt in count():
        best = F.min(struct(preference, *_POSTING_COLUMNS))
        pivots = postings.groupBy("token").agg(
            *(best[name].alias(name) for name in _POSTING_COLUMNS)
        )
        met = _join_postings(postings, pivots).where(
            col("doc_id") != col("other.doc_id")
        )
        parents = _merge_components(parents, _verified(met, sets, rule, store), store)
        postings = _cross_component_postings(postings, parents, rule, store)
        size, left = postings.agg(
            F.count("*"), sum_counts("list_size", col("outside"))
        ).first()
        if left <= _COMPARISONS_PER_POSTING * size or (
            left_before and 2 * left > left_before
        ):
            break
        preference = xxhash64("doc_id", lit(attempt))
        left_before = left
    if not left:
        return parents
    met = _join_postings(postings, postings.where("outside")).where(
        ~col("outside") | (col("component") < col("other.component"))
    )
    return _merge_components(parents, _verified(met, sets, rule, store), store)


def _cross_component_postings(
    postings: DataFrame, parents: DataFrame, rule: SimilarityRule, store: Store
) -> DataFrame:
    """The postings of tokens in several components, marked if ``outside`` the token's largest.

    One that comes too late in its set even for the token's smallest set can match none, and goes.
    """
    labels = parents.withColumnRenamed("node", "doc_id")
    labelled = store(
        postings.join(labels, "doc_id", "left").select(
            "token", *_POSTING_COLUMNS, coalesce("parent", "doc_id").alias("component")
        )
    )
    lists = (
        labelled.groupBy("token", "component")
        .agg(F.count("*").alias("count"), F.min("size").alias("smallest"))
        .groupBy("token")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("list_size"),
            F.min("smallest").alias("smallest"),
        )
        .where(col("largest.count") < col("list_size"))
    )
    reachable = col("remaining") + col("matches")
    return store(
        lookup(labelled, lists, ["token"])
        .where(rule.is_enough(reachable, col("size") + col("smallest")))
        .withColumn("outside", col("component") != col("largest.component"))
        .drop("largest", "smallest")
    )


def _merge_components(
    parents: DataFrame | None, links: DataFrame, store: Store
) -> DataFrame:
    edges = links.selectExpr("doc_id AS node", "other_id AS parent")
    return connected_components(
        edges if parents is None else edges.union(parents), store
    )
