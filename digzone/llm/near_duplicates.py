"""Near-duplicate document detection with a chosen-path MinHash join.

Documents with identical shingle sets are deduplicated first. The trees then cluster potentially
similar sets into candidate groups using only their sketches. Only candidates are shingled again,
and every edge is verified on the full sets. No step enumerates all pairs of a large cluster.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from digzone.llm.batches import make_text_udf
from digzone.llm.chosen_path import ChosenPath, find_candidate_edges
from digzone.llm.prefix_filter import split_by_rare_shingles
from digzone.llm.rows import pack_rows, unpack_rows, utf8
from digzone.llm.shingles import MinHasher, fingerprint, jaccard_test, shingle_set
from digzone.llm.tiles import link_tiles, assign_tiles
from digzone.operators.bloom import BloomFilter
from digzone.operators.components import connected_components
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize

# Approximate number of shingles per block for exact comparison. Each set is charged a fixed
# overhead on top of its size, which also bounds the number of sets per block.
SHINGLES_PER_BLOCK = 750_000
SET_OVERHEAD = 500
# One in this many members of a block is also compared with the next block.
OVERLAP_STEP = 8

DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 5,
    search: ChosenPath = ChosenPath(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Two documents match if the Jaccard similarity of their word shingle sets is at least
    ``search.similarity``. ``component_id`` is the smallest id in the connected component, and that
    document is kept.

    Null or wordless texts have no shingles. They never match and are always kept, as are rows with
    a null id. Long texts are not truncated. Duplicate rows each produce an output row. Rows with
    the same id but different texts are clustered by text, and the shared id may connect those
    clusters. Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_documents(docs, words_per_shingle, search, block_shingles).drop(
        "text_hash"
    )


def _cluster_documents(
    docs: DataFrame, words_per_shingle: int, search: ChosenPath, block_shingles: int
) -> DataFrame:
    """Compute ``find_near_duplicates`` output, plus ``text_hash`` to disambiguate duplicate ids."""
    docs = docs.select(col("doc_id").cast("bigint"), utf8("text").alias("text"))
    sketches = materialize(_compute_sketches(docs, words_per_shingle, search))
    is_searchable = "n_shingles > 0 AND doc_id IS NOT NULL"
    # The id column is the first half of the fingerprint and is only used to find candidates.
    distinct_sets = materialize(
        sketches.filter(is_searchable)
        .groupBy("id", "check")
        .agg(F.min(struct("doc_id", "n_shingles", "roots", "sketch")).alias("first"))
        .select("id", "check", "first.*")
    )
    candidate_groups = connected_components(find_candidate_edges(distinct_sets, search))
    candidates = distinct_sets.join(
        candidate_groups.selectExpr("node AS id", "component AS group"), "id"
    )
    candidates = _with_shingles(candidates, docs, words_per_shingle)
    components = _verify_components(candidates, search.similarity, block_shingles)

    component_lookup = distinct_sets.join(components, "doc_id", "left").selectExpr(
        "id", "check", "true AS searched", "coalesce(component, doc_id) AS component"
    )
    rows = sketches.selectExpr(
        *DOCUMENT_KEY, "n_shingles", "id", "check", f"{is_searchable} AS searched"
    )
    return (
        lookup_join(rows, component_lookup, ["id", "check", "searched"])
        .selectExpr(
            *DOCUMENT_KEY, "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, words_per_shingle: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with their columns unchanged.

    Rows with the same kept id and text are deduplicated to one. Different texts that share an id
    are kept or dropped independently. Rows with a null id are always kept. Only potentially
    affected documents are shuffled.
    """
    affected_keys = materialize(
        _cluster_documents(docs, words_per_shingle, search, SHINGLES_PER_BLOCK)
        .filter("doc_id IS NOT NULL")
        .groupBy(DOCUMENT_KEY)
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    rows = pack_rows(
        docs, doc_id=col("doc_id").cast("bigint"), text_hash=xxhash64(utf8("text"))
    )
    rows_with_id = rows.filter("doc_id IS NOT NULL")
    bloom = BloomFilter(affected_keys, *DOCUMENT_KEY)
    retained = lookup_join(
        bloom.passing(rows_with_id), affected_keys, DOCUMENT_KEY
    ).filter("kept IS NOT FALSE")
    dedup_window = Window.partitionBy(DOCUMENT_KEY).orderBy("doc_id")
    deduplicated = retained.withColumn(
        "repeat", row_number().over(dedup_window)
    ).filter("repeat = 1")
    unaffected = bloom.failing(rows_with_id).union(rows.filter("doc_id IS NULL"))
    return unpack_rows(unaffected.select("row").union(deduplicated.select("row")))


def _compute_sketches(
    docs: DataFrame, words_per_shingle: int, search: ChosenPath
) -> DataFrame:
    hasher = MinHasher(search.trees, search.seed)

    def compute_sketch(text: bytes) -> tuple:
        shingles = shingle_set(text, words_per_shingle)
        return len(shingles), *fingerprint(shingles), *hasher.tokens(shingles)

    fields = "n_shingles: bigint, id: bigint, check: bigint, roots: array<bigint>, sketch: binary"
    sketch_col = make_text_udf(compute_sketch, f"struct<{fields}>")(col("text"))
    sketches = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), sketch_col.alias("set")
    )
    return sketches.select(*DOCUMENT_KEY, "set.*")


def _with_shingles(
    candidates: DataFrame, docs: DataFrame, words_per_shingle: int
) -> DataFrame:
    """Return each candidate's ``group``, ``n_shingles`` and ``shingles``, with doc_id as ``id``."""

    def compute_shingles(text: bytes) -> tuple:
        shingles = shingle_set(text, words_per_shingle)
        return fingerprint(shingles)[1], shingles.tobytes()

    candidates = materialize(
        candidates.select("group", "doc_id", "check", "n_shingles")
    )
    shingles_col = make_text_udf(
        compute_shingles, "struct<check: bigint, shingles: binary>"
    )(col("text"))
    return materialize(
        BloomFilter(candidates, "doc_id")
        .passing(docs)
        .select("doc_id", inline(array(shingles_col)))
        .dropDuplicates(["doc_id", "check"])
        .join(candidates, ["doc_id", "check"])
        .selectExpr("group", "doc_id AS id", "n_shingles", "shingles")
    )


def _verify_components(
    candidates: DataFrame, similarity: float, block_shingles: int
) -> DataFrame:
    """Return the exact ``component`` of each matched ``doc_id`` within its candidate group.

    Each group is hash-partitioned into blocks, and each block is compared with itself and a sample
    of an adjacent block. This resolves single-block groups and connects most of a larger cluster.
    Candidates outside the group's largest component (``core``) are marked ``loose`` and compared
    with the whole group. If they exceed one block, the group is first split by its rare shingles.
    """
    similarity_test = partial(jaccard_test, similarity=similarity)
    is_non_core = expr("component != core")
    weight = least(col("n_shingles") + SET_OVERHEAD, lit(block_shingles))

    def count_blocks(condition: str) -> Column:
        return ceil(F.sum(when(expr(condition), weight).otherwise(0)) / block_shingles)

    def compute_block_layout(labelled: DataFrame) -> DataFrame:
        component_sizes = labelled.groupBy("group", "component").count()
        cores = component_sizes.groupBy("group").agg(
            expr("max((count, component)).component AS core")
        )
        flagged = lookup_join(labelled, cores, ["group"]).withColumn(
            "loose", is_non_core
        )
        layout = flagged.groupBy("group", "core").agg(
            count_blocks("loose").alias("loose_blocks"),
            count_blocks("NOT loose").alias("core_blocks"),
        )
        return materialize(layout)

    large_groups = (
        candidates.groupBy("group")
        .agg(count_blocks("true").alias("blocks"))
        .filter("blocks > 1")
    )
    large_groups = materialize(large_groups)
    id_hash = xxhash64("id")
    n_blocks = coalesce("blocks", lit(1))
    primary_block = pmod(id_hash, n_blocks)
    in_overlap = pmod(shiftright(id_hash, 32), OVERLAP_STEP) == 0
    block_ids = array_distinct(
        array(primary_block, pmod(primary_block + in_overlap.cast("int"), n_blocks))
    )
    block_assignments = (
        lookup_join(candidates, large_groups, ["group"])
        .withColumn("block", explode(block_ids))
        .withColumn("tile", xxhash64("group", "block"))
    )
    components = connected_components(
        link_tiles(block_assignments, "shingles", similarity_test)
    )

    if not large_groups.isEmpty():
        labelled = materialize(
            lookup_join(candidates, large_groups, ["group"], "left_semi")
            .join(components.selectExpr("node AS id", "component"), "id", "left")
            .withColumn("component", coalesce("component", "id"))
        )
        layout = compute_block_layout(labelled)
        groups_to_split = layout.filter("loose_blocks > 1")
        if not groups_to_split.isEmpty():
            regrouped = split_by_rare_shingles(
                lookup_join(labelled, groups_to_split, ["group"], "semi"), similarity
            )
            labelled = materialize(
                union_all(
                    [
                        lookup_join(labelled, groups_to_split, ["group"], "anti"),
                        regrouped,
                    ]
                )
            )
            layout = compute_block_layout(labelled)
        flagged = lookup_join(labelled, layout, ["group"], "inner").withColumn(
            "loose", is_non_core
        )
        tiles = assign_tiles(flagged, col("loose_blocks"), col("core_blocks"))
        known_edges = components.selectExpr("node AS a", "component AS b")
        components = connected_components(
            known_edges.union(link_tiles(tiles, "shingles", similarity_test))
        )
    return components.selectExpr("node AS doc_id", "component")
