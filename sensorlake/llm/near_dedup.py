"""Near-duplicate detection with SetSketch: LSH banding, joint similarity estimation and exact verification.

1. Documents with identical shingle sets are collapsed into a single *node*.
2. Nodes whose registers match in a band share a *bucket*.
3. Each node is compared with its *hub*, the most central node of its buckets. This single comparison
   per node connects most of a near-duplicate group, and the connected nodes get the same *label*.
4. Buckets that still have multiple labels are split into tiles, where nodes outside the most common label
   are compared with all others. A pair that shares a bucket is skipped only if it is already connected.
5. The connected components of the verified links are the duplicate groups.

The data can be heavily skewed: one set, bucket, hub or component may hold a third of all rows. Each is
therefore aggregated before the shuffle and joined back with `lookup_join`, which salts hot keys. Most texts
have no near duplicate, and Bloom filters exclude those from every shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.frames import (
    NULL_ID_SENTINEL,
    Materializer,
    add_computed_columns,
    group_count,
    doc_id_or_sentinel,
    work_tables,
)
from sensorlake.llm.near_links import SimilarityCriteria
from sensorlake.llm.parcels import arrow_schema
from sensorlake.operators.components import connected_components
from sensorlake.operators.prefilter import certain_misses, possible_matches
from sensorlake.operators.skew import lookup_join, force_shuffle_join
from sensorlake.sources.scratch import materialize

_IDENTITY_KEY = ["id", "text_hash"]
_LINKS_SCHEMA = "a long, b long"
# Approximate bytes of text per verification batch, and per cell (a partition of one hub's nodes).
_BATCH_BYTES = 4 << 20
_CELL_BYTES = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityCriteria = SimilarityCriteria(),
    tile_nodes: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    The component id is the smallest id in the connected component, and a document is kept if it has that id. Texts
    that are null or contain no words are never linked. Rows that share an id are evaluated on their own texts, and
    null ids sort last. A task compares at most ``tile_nodes`` nodes of a bucket with as many others.

    Texts are shingled without truncation, and empty input returns an empty result. Links between different sets are
    verified on the full sets. Sets with the same size and 128-bit fingerprint are assumed equal without comparison.
    """
    groups = _assign_groups(docs, similarity, tile_nodes)
    component = F.when(
        F.col("first.id") != NULL_ID_SENTINEL, F.col("first.id")
    ).otherwise(F.col("doc_id"))
    is_kept = F.col("first.id") == F.col("id")
    return groups.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityCriteria = SimilarityCriteria(),
    tile_nodes: int = 512,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unchanged row with the smallest id per `near_duplicate_groups` group."""
    is_first = (F.col("first") == F.struct(*_IDENTITY_KEY)).alias("is_first")
    key_counts = (
        _assign_groups(docs, similarity, tile_nodes)
        .groupBy(*_IDENTITY_KEY, is_first)
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    rows = docs.select(*_identity_columns(), F.struct("*").alias("row"))
    possible_duplicates = possible_matches(
        rows, duplicate_keys, _IDENTITY_KEY
    ).dropDuplicates(_IDENTITY_KEY)
    deduplicated = possible_duplicates.join(
        duplicate_keys.filter(~F.col("is_first")), _IDENTITY_KEY, "left_anti"
    )
    return (
        certain_misses(rows, duplicate_keys, _IDENTITY_KEY)
        .union(deduplicated)
        .select("row.*")
    )


def _identity_columns() -> list[Column]:
    return [doc_id_or_sentinel().alias("id"), F.xxhash64("text").alias("text_hash")]


def _assign_groups(
    docs: DataFrame, similarity: SimilarityCriteria, tile_nodes: int
) -> DataFrame:
    """Return each row's identity key and shingle count, with the key of its group's canonical row as ``first``."""
    texts = docs.select("doc_id", "text", *_identity_columns())
    with work_tables(docs.sparkSession) as store:
        sketch_ddl = "n_shingles long, fingerprint binary, sketch binary"
        rows = store(
            add_computed_columns(
                texts, "text", similarity.sketch, sketch_ddl, portion=1 << 18
            ).drop("text")
        )
        nodes = store(
            rows.filter(F.col("n_shingles") > 0)
            .groupBy("fingerprint", "n_shingles")
            .agg(F.min(F.struct(*_IDENTITY_KEY, "sketch")).alias("first"))
            .select(
                "fingerprint",
                "n_shingles",
                "first.*",
                F.monotonically_increasing_id().alias("node"),
            )
        )
        members = store(_find_shared_buckets(nodes, similarity, store))
        candidates = store(
            _find_candidates(members, nodes, texts.drop("doc_id"), store)
        )
        links = _Linker(similarity, members, candidates, tile_nodes, store).links()

        linked = connected_components(links).join(nodes, "node")
        canonical_keys = linked.groupBy("component").agg(
            F.min(F.struct(*_IDENTITY_KEY)).alias("first")
        )
        node_groups = nodes.join(
            lookup_join(linked, canonical_keys, ["component"]).select("node", "first"),
            "node",
            "left",
        )
        canonical_key = F.coalesce("first", F.struct(*_IDENTITY_KEY)).alias("first")
        grouped = lookup_join(
            rows,
            node_groups.select("fingerprint", canonical_key),
            ["fingerprint"],
            "left",
        )
        return materialize(
            grouped.select("doc_id", *_IDENTITY_KEY, "n_shingles", canonical_key)
        )


def _find_shared_buckets(
    nodes: DataFrame, similarity: SimilarityCriteria, store: Materializer
) -> DataFrame:
    """Return ``node``, ``band``, ``bucket`` and ``bucket_size`` for each member of a bucket with multiple nodes."""
    band_bytes = 2 * similarity.band_registers
    keys = [
        F.xxhash64(
            F.lit(band), F.substring("sketch", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    banded = nodes.select("node", F.posexplode(F.array(*keys)).alias("band", "bucket"))
    bucket_sizes = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter(F.col("bucket_size") > 1)
    )
    return lookup_join(force_shuffle_join(banded), store(bucket_sizes), ["bucket"])


def _find_candidates(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Return the nodes that share a bucket, with their ``centrality``, ``text`` and text size in ``bytes``."""
    centralities = members.groupBy("node").agg(F.sum("bucket_size").alias("centrality"))
    candidates = store(
        centralities.join(possible_matches(nodes, members, ["node"]), "node")
    )
    candidate_texts = possible_matches(texts, candidates, _IDENTITY_KEY).dropDuplicates(
        _IDENTITY_KEY
    )
    return candidates.join(
        force_shuffle_join(candidate_texts), _IDENTITY_KEY
    ).withColumn("bytes", F.octet_length("text"))


@dataclass(frozen=True)
class _Linker:
    """Finds near-duplicate links among ``candidates``, the nodes that are ``members`` of shared buckets."""

    similarity: SimilarityCriteria
    members: DataFrame
    candidates: DataFrame
    tile_nodes: int
    store: Materializer

    def links(self) -> DataFrame:
        hubs = self.store(self._hubs())
        hub_pairs = hubs.filter(F.col("hub") != F.col("node")).withColumnRenamed(
            "node", "tile"
        )
        endpoints = hub_pairs.select(
            "tile", "cell", F.explode(F.array("tile", "hub")).alias("node")
        )
        hub_links = self.store(
            self._verify(
                endpoints.withColumns({"side": F.col("node"), "band": F.lit(-1)})
            )
        )
        labelled = self.store(self._labels(hubs, hub_links))
        return hub_links.union(self.store(self._verify(self._tiles(labelled))))

    def _hubs(self) -> DataFrame:
        """Assign each node a ``hub`` and a ``cell``, a bounded partition of that hub's nodes verified together."""
        scored_members = self.members.join(
            self.candidates.select("node", "centrality"), "node"
        )
        centres = scored_members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node")).alias("centre")
        )
        hub_candidates = (
            lookup_join(self.members, centres, ["bucket"])
            .groupBy("node", "centre")
            .count()
        )
        priority = F.struct(F.col("centre.node") != F.col("node"), "count", "centre")
        hubs = hub_candidates.groupBy("node").agg(
            F.max(priority)["centre"]["node"].alias("hub")
        )
        hubs = self.store(hubs.join(self.candidates.select("node", "bytes"), "node"))
        cell_counts = hubs.groupBy("hub").agg(
            F.ceil(F.sum("bytes") / _CELL_BYTES).alias("cells")
        )
        cell = F.xxhash64("hub", F.pmod(F.xxhash64("node"), "cells"))
        return lookup_join(hubs, cell_counts, ["hub"]).select(
            "node", "hub", cell.alias("cell")
        )

    def _labels(self, hubs: DataFrame, links: DataFrame) -> DataFrame:
        """Add each member's cell and ``label``, the node reached by following up to two verified hub links."""
        symmetric_links = links.toDF("node", "hub").union(links.select("b", "a"))
        verified_hubs = hubs.join(symmetric_links, ["node", "hub"], "left_semi").select(
            "node", "hub"
        )
        hub_paths = lookup_join(
            verified_hubs, verified_hubs.toDF("hub", "beyond"), ["hub"], "left"
        )
        label = F.coalesce("beyond", "hub", "node").alias("label")
        return self.members.join(
            hubs.drop("hub")
            .join(hub_paths, "node", "left")
            .select("node", "cell", label),
            "node",
        )

    def _tiles(self, labelled: DataFrame) -> DataFrame:
        """Partition each multi-label bucket, and pair each partition outside its ``main`` label with every partition."""
        label_counts = labelled.groupBy("bucket", "label").count().groupBy("bucket")
        bucket_stats = label_counts.agg(
            F.sum("count").alias("total"),
            F.max(F.struct("count", "label")).alias("main"),
        )
        main_count = F.when(
            F.col("total") > self.tile_nodes, F.col("main.count")
        ).otherwise(0)
        tile_grids = bucket_stats.filter(F.col("total") > F.col("main.count")).select(
            "bucket",
            F.when(main_count > 0, F.col("main.label")).alias("main"),
            F.ceil((F.col("total") - main_count) / self.tile_nodes).alias(
                "loose_parts"
            ),
            F.ceil(main_count / self.tile_nodes).alias("main_parts"),
        )
        in_main = F.col("label").eqNullSafe(F.col("main"))
        node_hash = F.xxhash64("node")
        part = F.when(
            in_main, F.col("loose_parts") + F.pmod(node_hash, "main_parts")
        ).otherwise(F.pmod(node_hash, "loose_parts"))
        num_paired_parts = F.col("loose_parts") + F.when(in_main, 0).otherwise(
            F.col("main_parts")
        )
        return (
            lookup_join(labelled, tile_grids, ["bucket"])
            .withColumn("part", part)
            .withColumn(
                "other",
                F.explode(F.sequence(F.lit(0).cast("long"), num_paired_parts - 1)),
            )
            .select(
                F.xxhash64(
                    "bucket", F.least("part", "other"), F.greatest("part", "other")
                ).alias("tile"),
                F.when(F.col("part") == F.col("other"), F.col("label"))
                .otherwise(F.col("part"))
                .alias("side"),
                "node",
                "band",
                "cell",
            )
        )

    def _verify(self, tiles: DataFrame) -> DataFrame:
        """Filter each tile's pairs by sketch, then verify them exactly, sending each text once per batch that needs it."""
        spark = tiles.sparkSession
        similarity = self.similarity
        tiles = self.store(tiles)
        parcel_ddl = "meeting long, left array<long>, right array<long>, nodes array<long>, bytes array<int>"
        parcel_schema = arrow_schema(parcel_ddl)
        link_schema = arrow_schema(_LINKS_SCHEMA)
        num_batches = group_count(spark, tiles.count(), 8 * self.tile_nodes)
        parcels = self.store(
            lookup_join(
                tiles,
                self.candidates.select("node", "n_shingles", "bytes", "sketch"),
                ["node"],
            )
            .groupBy(F.pmod(F.xxhash64("tile"), F.lit(num_batches)))
            .applyInArrow(
                lambda members: pa.table(similarity.shortlist(members), parcel_schema),
                parcel_ddl,
            )
        )

        parcel_bytes = F.aggregate(
            "bytes",
            F.size("left") * F.lit(16).cast("long"),
            lambda acc, size: acc + size,
        )
        num_batches = group_count(
            spark, parcels.agg(F.sum(parcel_bytes)).first()[0], _BATCH_BYTES
        )
        batch = F.pmod("meeting", F.lit(num_batches)).alias("batch")
        batch_nodes = parcels.select(batch, F.explode("nodes").alias("node")).distinct()
        return (
            batch_nodes.join(self.candidates.select("node", "text"), "node")
            .groupBy("batch")
            .cogroup(parcels.select(batch, "left", "right").groupBy("batch"))
            .applyInArrow(
                lambda texts, pairs: pa.table(
                    similarity.confirm(texts, pairs), link_schema
                ),
                _LINKS_SCHEMA,
            )
        )
