"""Near-duplicate groups by HyperMinHash sketches and exact confirmation.

Every document's set of word shingles is summarized by 200 registers. Each
holds the minimum of one hash function over the set in 16 bits: its number of
leading zeros and the ten bits that follow. Bands of five registers are bucket
keys. Documents that meet in a bucket are candidates; their similarity is
estimated from all registers, corrected for chance collisions, and candidates
that may reach the threshold are confirmed on their full sets.

Within a bucket, members are first compared with two hubs only. Once the links
found so far have been merged into groups, the members left outside the hub's
group are compared with all others in blocks, on their full sets. So most of a
large group of copies costs comparisons in proportion to its size, and no link
between documents that met in a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.llm.byte_hashing import mix, shingle_sets, text_blocks
from uptimekit.llm.components import connected_components
from uptimekit.llm.frames import broadcast_if_small, stored
from uptimekit.session import reliable_checkpoint

SHINGLE_WORDS = 4
MIN_SIMILARITY_PERCENT = 80
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# Four standard deviations of an estimate at the threshold.
ESTIMATE_MARGIN = 0.115
BLOCK_DOCS = 500

_draw = np.random.Generator(np.random.PCG64(7))
_FACTORS = _draw.integers(0, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
_MASKS = _draw.integers(0, 1 << 32, REGISTERS, np.uint32)
_BAND_FACTORS = _draw.integers(0, 1 << 64, BAND_REGISTERS, np.uint64) | np.uint64(1)
_BAND_SALTS = _draw.integers(0, 1 << 64, BANDS, np.uint64)


def text_shingles(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return next(shingle_sets(data, np.array([0, len(data)]), shingle_words))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set of 64-bit hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 256):
        np.minimum(least, ((short[k : k + 256, None] ^ _MASKS) * _FACTORS).min(axis=0), out=least)
    bits = np.frexp(least.astype(np.float64))[1].astype(np.uint64)
    leading = np.uint64(32) - bits
    mantissa = ((least.astype(np.uint64) << (leading + np.uint64(1))) & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - MANTISSA_BITS)
    return ((leading << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    parts = sketch.reshape(BANDS, BAND_REGISTERS).astype(np.uint64) * _BAND_FACTORS
    return mix(parts.sum(axis=1, dtype=np.uint64) + _BAND_SALTS).view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> float:
    """Jaccard similarity from registers, less the matches expected by chance.

    Minima of unrelated sets of n and m elements share their leading zeros and
    mantissa with probability 0.72 nm / (n + m)^2 / 2^mantissa bits.
    """
    chance = 0.7213 * n_a * n_b / (n_a + n_b) ** 2 / (1 << MANTISSA_BITS)
    return (np.count_nonzero(a == b) / REGISTERS - chance) / (1 - chance)


def sketch_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc, text) as doc, n_shingles, two halves of a set fingerprint, band keys and registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                sizes, prints, keys, sketches = [], [], [], []
                for s in shingle_sets(data, offsets, shingle_words):
                    sizes.append(len(s))
                    prints.append((s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)))
                    r = registers(s) if len(s) else np.zeros(0, np.uint16)
                    keys.append(band_keys(r) if len(s) else np.zeros(0, np.int64))
                    sketches.append(r.tobytes())
                low, high = np.array(prints, np.uint64).view(np.int64).T
                ends = np.cumsum([0, *map(len, keys)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(low),
                        pa.array(high),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys))),
                        pa.array(sketches, pa.binary()),
                    ],
                    names=["doc", "n_shingles", "low", "high", "keys", "registers"],
                )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(
        sketch, f"doc {kind}, n_shingles long, low long, high long, keys array<long>, registers binary"
    )


def _join_both(pairs: DataFrame, sides: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the columns of ``sides`` for each end, suffixed _a and _b."""
    for end in ("a", "b"):
        side = sides.select(*(F.col(c).alias(end if c == "doc" else f"{c}_{end}") for c in sides.columns))
        pairs = side.join(pairs, end)
    return pairs


def confirmed_links(
    pairs: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The candidate pairs whose full sets reach the threshold."""

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        read = lambda x: np.frombuffer(x, np.uint16)
        return pd.Series([estimated_similarity(read(x), read(y), n, m) for x, y, n, m in zip(a, b, n_a, n_b)], dtype=float)

    @F.pandas_udf("boolean")
    def confirm(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        sets: dict[str, np.ndarray] = {}

        def of(text: str) -> np.ndarray:
            if text not in sets:
                if len(sets) >= 64:
                    sets.clear()
                sets[text] = text_shingles(text, shingle_words)
            return sets[text]

        for first, second in batches:
            out = []
            for a, b in zip(first, second):
                a, b = of(a), of(b)
                common = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pd.Series(out, dtype=bool)

    known = _join_both(broadcast_if_small(pairs), sketches.select("doc", "registers", "n_shingles"))
    likely = known.where(
        estimate("registers_a", "registers_b", "n_shingles_a", "n_shingles_b") >= percent / 100 - ESTIMATE_MARGIN
    )
    likely = reliable_checkpoint(likely.select("a", "b").distinct())
    texts = _join_both(broadcast_if_small(likely), docs)
    return reliable_checkpoint(texts.where(confirm("text_a", "text_b")).select("a", "b").distinct())


def _pairs(members: DataFrame, hub: str) -> DataFrame:
    return members.where(F.col("doc") != F.col(hub)).select(
        F.least("doc", hub).alias("a"), F.greatest("doc", hub).alias("b")
    )


def _group_sets(sketches: DataFrame, sets: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Components over one document of every distinct set: (node, component)."""
    own = sets.select(F.col("first").alias("doc"))
    banded = sketches.join(own, "doc", "left_semi").select("doc", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n"), F.min("doc").alias("low"), F.max("doc").alias("high"))
    shared = shared.where(F.col("low") < F.col("high")).select("key", "n")
    members = reliable_checkpoint(banded.join(shared, "key"))
    # The document that meets most others is the likeliest origin of a group. Buckets of one
    # group share it through their own busiest members, so few documents serve as hubs.
    met = members.groupBy("doc").agg(F.sum("n").alias("met"))
    busiest = members.join(met, "doc").groupBy("key").agg(
        F.max(F.struct("met", "doc")).alias("top"), F.min_by("doc", F.xxhash64("doc", "key")).alias("other")
    )
    around = reliable_checkpoint(members.join(busiest, "key").select("key", "doc", "top", "other"))
    origins = around.groupBy(F.col("doc").alias("busy")).agg(F.max("top")["doc"].alias("origin"))
    around = reliable_checkpoint(
        around.join(origins, around["top"]["doc"] == origins["busy"]).select("key", "doc", "origin", "other")
    )
    near_hubs = reliable_checkpoint(_pairs(around, "origin").union(_pairs(around, "other")).distinct())
    links = confirmed_links(near_hubs, sketches, docs, percent, shingle_words)
    groups = reliable_checkpoint(connected_components(links))
    labelled = around.join(groups, around["doc"] == groups["node"], "left").select(
        "key", "doc", "origin", F.coalesce("component", "doc").alias("component")
    )
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = labelled.join(mixed.where("low < high").select("key"), "key").select("doc", "origin", "component").distinct()
    more = _links_across(reliable_checkpoint(apart), groups, docs, percent, shingle_words)
    known = groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.union(more))


def _links_across(apart: DataFrame, groups: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links between members of different groups that met around one origin.

    Members outside the origin's own group are compared with all others around
    it. Both sides are split into blocks of about ``BLOCK_DOCS`` documents; one
    task takes a pair of blocks, and one link per document and group leaves it.
    """
    homes = groups.select(F.col("node").alias("origin"), F.col("component").alias("home"))
    placed = apart.join(homes, "origin", "left").withColumn(
        "outside", F.col("component") != F.coalesce("home", "origin")
    )
    blocks = lambda rows: F.ceil(rows / BLOCK_DOCS).cast("int")
    sizes = placed.groupBy("origin").agg(
        blocks(F.count("*")).alias("n_all"), blocks(F.count_if("outside")).alias("n_outside")
    )
    placed = placed.join(sizes.where("n_outside > 0"), "origin").select("doc", "origin", "component", "outside", "n_all", "n_outside")
    texts = docs.join(broadcast_if_small(reliable_checkpoint(placed)), "doc")
    own = lambda n: F.pmod(F.xxhash64("doc"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["origin", "doc", "component", "text"]
    left = texts.where("outside").select(*columns, F.lit(True).alias("asks"), own("n_outside").alias("i"), every("n_all").alias("j"))
    right = texts.select(*columns, F.lit(False).alias("asks"), own("n_all").alias("j"), every("n_outside").alias("i"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["asks", "doc", "text"])
        asks = block["asks"].to_numpy()
        common, size = common_shingles([text_shingles(t, shingle_words) for t in block["text"]], asks)
        group = block["component"].to_numpy()
        enough = (100 + percent) * common >= percent * (size[asks][:, None] + size[~asks])
        x, y = np.nonzero(enough & (group[asks][:, None] != group[~asks]))
        doc = block["doc"].to_numpy()
        found = pd.DataFrame({"a": doc[asks][x], "b": doc[~asks][y], "group": group[~asks][y]})
        return found.drop_duplicates(["a", "group"])[["a", "b"]]

    kind = docs.schema["doc"].dataType.simpleString()
    pairs = left.unionByName(right).groupBy("origin", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}")
    return reliable_checkpoint(pairs.distinct())


def common_shingles(sets: list[np.ndarray], asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that each asking set shares with each other one, and the size of every set."""
    size = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    shingle, row = shingle[order], np.repeat(np.arange(len(sets)), size)[order]
    common = np.zeros((asks.sum(), (~asks).sum()), np.float32)
    for first in range(0, int(shingle[-1]) + 1, 4096):
        part = slice(*np.searchsorted(shingle, [first, first + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[part], shingle[part] - first] = 1
        common += held[asks] @ held[~asks].T
    return common, size


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per input row with its group of near-duplicates.

    Documents are linked when their sets of ``shingle_words``-word shingles
    share ``percent`` percent of their union or more. ``component_id`` is the smallest id reachable over
    links, ``n_shingles`` the size of the set, and ``kept`` marks the document
    that stands for its group. Null, empty and blank texts have no shingles and
    no links. A row without an id is kept, with a null group. Rows that repeat
    an id are one document with several texts. Other columns are ignored.
    """
    wanted = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = stored(sketch_documents(wanted, shingle_words), "sketches")
    linkable = sketches.where(F.col("doc").isNotNull() & (F.col("n_shingles") > 0))
    same = ["low", "high", "n_shingles"]
    sets = reliable_checkpoint(linkable.groupBy(*same).agg(F.min("doc").alias("first")))
    groups = _group_sets(linkable, sets, wanted.where(F.col("doc").isNotNull()), percent, shingle_words)
    by_set = sets.join(groups, sets["first"] == groups["node"], "left").select(
        *same, F.coalesce("component", "first").alias("component")
    )
    found = sketches.select("doc", *same).join(by_set, same, "left")
    component = F.coalesce("component", "doc")
    return found.select(
        F.col("doc").alias(id_col),
        "n_shingles",
        F.when(F.col("doc").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"),
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate group, columns unchanged."""
    copies = reliable_checkpoint(
        group_near_duplicates(docs, id_col=id_col, **options).where("not kept").select(id_col).distinct()
    )
    return docs.join(broadcast_if_small(copies), id_col, "left_anti").select(*docs.columns)
