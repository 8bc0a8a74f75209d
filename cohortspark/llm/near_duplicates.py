"""Near-duplicate documents by fast similarity sketches, banding and exact comparison.

A sketch fills its coordinates in rounds: in each round every shingle is hashed to
one coordinate and offers a value that any earlier round beats, and a document is
done once each of its coordinates holds a value. If ``coordinates`` rounds leave gaps, round
``coordinates + i`` offers every shingle to coordinate i, so none stays empty. Two
documents agree in a coordinate with probability equal to their Jaccard similarity,
with concentration as for independent permutations, at a cost near one hash a shingle.

Documents with equal shingle sets are first merged into classes. Classes that agree
in a band meet in a bucket. Each is first compared with the most widely matched centre of
its buckets, then with the next 31, 992, ... centres, and only while a bucket still holds
unconnected classes. So a group of thousands of copies costs about one
comparison a member. A later pair meets only in the first bucket that both share, and only if
enough of two larger sketches agrees, so thousands of texts that are just not similar enough
don't all meet in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .components import connected_components
from .textops import PrefixHash, Words, mix, rows_of, shingles, text_chunks

COORDINATES = 256
BAND_ROWS = 6
BANDS = COORDINATES // BAND_ROWS
GROWTH = 32
#: Coordinates of the sketches that later pairs are judged by.
FINE_COORDINATES = 1024
FINE_BYTES = 1 << 18
#: Chance that a pair at the similarity limit is dropped for what its sketches share.
SKETCH_MISS = 1e-6


def sketch(found: np.ndarray, first: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Sketch of each document with a shingle: array (documents, coordinates).

    ``coordinates`` is a power of two. Rows of documents without shingles
    keep the largest 64-bit value. A round's hash is the mixed shingle times an odd
    number: its top bits name the coordinate, the next ones are the value.
    """
    bits = np.uint64(coordinates.bit_length() - 1)
    above = max(np.uint64(10), bits + np.uint64(1))  # the round stands above the value
    multipliers = mix(np.arange(1, 2 * coordinates + 1, dtype=np.uint64)) | np.uint64(1)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full((len(first) - 1) * coordinates, empty, np.uint64)
    row = rows_of(first)
    for k in range(2 * coordinates):
        if not len(row):
            break
        h = found * multipliers[k]
        at = (h >> (np.uint64(64) - bits)).view(np.int64) if k < coordinates else k - coordinates
        np.minimum.at(out, row * coordinates + at, ((h << bits) >> above) | np.uint64(k) << np.uint64(64) - above)
        gaps = (out.reshape(-1, coordinates) == empty).any(axis=1)
        if not gaps[row].all():
            found, row = found[gaps[row]], row[gaps[row]]
    return out.reshape(-1, coordinates)


def sketch_bits(coords: np.ndarray) -> np.ndarray:
    """Two mixed bits of every coordinate: all first bits of a document, then all second ones, as 64-bit words."""
    mixed = mix(coords)
    both = [np.packbits((mixed >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1) for k in range(2)]
    return np.hstack(both).view(np.int64)


def least_agreement(similarity: int) -> int:
    """Coordinates whose two bits agree in all pairs at ``similarity`` percent but a share of SKETCH_MISS."""
    p, total = (1 + 3 * similarity / 100) / 4, 0.0
    for k in range(FINE_COORDINATES + 1):
        chance = math.lgamma(FINE_COORDINATES + 1) - math.lgamma(k + 1) - math.lgamma(FINE_COORDINATES - k + 1)
        total += math.exp(chance + k * math.log(p) + (FINE_COORDINATES - k) * math.log1p(-p)) if p < 1 else k == FINE_COORDINATES
        if total > SKETCH_MISS:
            return k
    return FINE_COORDINATES


def _agreement(a: str, b: str) -> Column:
    """In how many coordinates the bits of two documents agree."""
    words = FINE_COORDINATES // 64
    differ = [F.col(a)[k].bitwiseXOR(F.col(b)[k]) for k in range(2 * words)]
    return F.lit(FINE_COORDINATES) - sum(F.bit_count(differ[k].bitwiseOR(differ[k + words])) for k in range(words))


def _first_shared(a: str, b: str) -> Column:
    """The smallest bucket that two documents share."""
    return F.array_min(F.array_intersect(a, b))


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                found, first = shingles(Words(data, offsets, lower=True), size)
                coords = sketch(found, first)
                flat = PrefixHash(np.ascontiguousarray(coords[:, : BANDS * BAND_ROWS]).reshape(-1))
                at = np.arange(0, len(coords) * BANDS * BAND_ROWS, BAND_ROWS)
                bands = mix(flat.ranges(at, at + BAND_ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(coords)))
                lists = pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), bands.view(np.int64))
                digest = PrefixHash(found).ranges(first[:-1], first[1:])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(np.diff(first)), pa.array(digest.view(np.int64)), lists],
                    ["doc_id", "n_shingles", "digest", "bands"])
    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, max_bytes=FINE_BYTES):
                found, first = shingles(Words(data, offsets, lower=True), size)
                bits = sketch_bits(sketch(found, first, FINE_COORDINATES))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.ListArray.from_arrays(first.astype(np.int32), found.view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, bits.size + 1, bits.shape[1], dtype=np.int32), bits.reshape(-1))],
                    ["node", "shingles", "bits"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose full shingle sets reach ``similarity`` percent."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b").withColumn("common", common)
            .where(F.col("common") * 100 >= similarity * (F.size("sa") + F.size("sb") - F.col("common")))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` percent or more.

    ``docs`` needs doc_id and text; other columns are ignored. Words are lower-cased
    (A-Z) and split at ASCII white space. Returns, per row of ``docs``: doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (whether the document is that one). A document with fewer than ``shingle_words``
    words has its whole sequence as one shingle; null, empty and blank texts link with
    nothing. Rows that share a doc_id are one document; a null doc_id links with nothing
    and is kept. A pair at exactly 80 percent is missed by every band with a
    probability near 3e-6 and by its sketch near 1e-6, at 85 percent near 1e-9.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = checkpoint(texts.mapInArrow(_sketches(shingle_words),
                                           "doc_id long, n_shingles long, digest long, bands array<long>"))
    known = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    same = known.join(classes.select("digest", "n_shingles", "node"), ["digest", "n_shingles"]).select(
        F.col("doc_id").alias("a"), F.col("node").alias("b"))

    # Every frame that outlives a step has one row a class; bands are unfolded where they are needed.
    in_bucket = Window.partitionBy("bucket")
    matches = (classes.select("node", F.explode("bands").alias("bucket"))
               .withColumn("size", F.count(F.lit(1)).over(in_bucket)).where("size > 1")
               .groupBy("node").agg(F.sum("size").alias("matches")))
    matched = checkpoint(classes.join(matches, "node").select("node", "n_shingles", "matches", "bands"))
    sets = checkpoint(texts.join(matched.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                      .mapInArrow(_shingle_sets(shingle_words), "node long, shingles array<long>, bits array<long>")
                      .dropDuplicates(["node"]))

    # Most copies are settled by one comparison, with the most widely matched centre of all their buckets.
    centre = F.max(F.struct("matches", "node", "n_shingles")).over(in_bucket)
    near = F.least("n_shingles", "nb") * 100 >= similarity * F.greatest("n_shingles", "nb")
    pairs = (matched.select("node", "n_shingles", "matches", F.explode("bands").alias("bucket"))
             .select("node", "n_shingles", centre.alias("centre")).withColumn("nb", F.col("centre.n_shingles"))
             .where(near & (F.col("node") != F.col("centre.node")))
             .groupBy(F.col("node").alias("a")).agg(F.max("centre").alias("centre")).select("a", F.col("centre.node").alias("b")))
    links, centres = checkpoint(_confirmed(pairs, sets, similarity)), 1
    labels = checkpoint(connected_components(links))
    while True:
        labelled = matched.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        seats = (labelled.select("node", "matches", "label", F.explode("bands").alias("bucket"))
                 .withColumn("low", F.min("label").over(in_bucket)).withColumn("high", F.max("label").over(in_bucket))
                 .where("low <> high")
                 .withColumn("rank", F.row_number().over(in_bucket.orderBy(F.desc("matches"), F.desc("node"))))
                 .groupBy("node").agg(F.collect_list(F.struct("bucket", "rank")).alias("seats")))
        members = checkpoint(labelled.join(seats, "node").join(sets.select("node", "bits"), "node").select(
            "node", "n_shingles", "label", "bits", "bands", F.inline("seats")))
        centre = members.where((F.col("rank") >= centres) & (F.col("rank") < GROWTH * centres)).select(
            "bucket", F.col("node").alias("b"), F.col("rank").alias("b_rank"), F.col("n_shingles").alias("nb"),
            F.col("label").alias("b_label"), F.col("bits").alias("b_bits"), F.col("bands").alias("b_bands"))
        if centre.isEmpty():
            break
        alike = near & (_agreement("bits", "b_bits") >= least_agreement(similarity)) & (F.col("bucket") == _first_shared("bands", "b_bands"))
        pairs = members.join(centre, "bucket").where((F.col("rank") > F.col("b_rank")) & (F.col("label") != F.col("b_label")) & alike)
        found = checkpoint(_confirmed(pairs.select(F.col("node").alias("a"), "b").distinct(), sets, similarity))
        if not found.isEmpty():
            links = links.union(found)
            labels = checkpoint(connected_components(links))
        centres *= GROWTH

    same = same.join(labels.withColumnRenamed("node", "b"), "b", "left").select("a", F.coalesce("label", "b").alias("b"))
    component = same.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles").join(component, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4)
