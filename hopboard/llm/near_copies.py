"""Near-copies of documents: circulant MinHash bands propose, exact Jaccard similarity confirms.

Every text becomes its set of word shingles, a signature and band keys. Texts
with the same set are one class, stood for by its smallest id. Classes that share
a band may be near-copies; ``links`` confirms them on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopboard.llm import shingles
from hopboard.llm.links import document_components, linked_components
from hopboard.session import cut_lineage, ship_package

def _features(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column("text"):
                found = shingles.shingle_set(text.as_py(), width)
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                keys.append(shingles.band_keys(shingles.signature(found)) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "bands"],
            )
    return run


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when their sets of distinct ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100;
    component_id is the smallest id reachable over links, the document's own
    included. Null, empty and blank texts have no shingles and link to
    nothing. Rows that share an id count as one document. A null id stays
    null and joins no group. Other columns are not read.

    Bands miss a pair just at the threshold once in 100,000 times when
    ``percent`` is 85 (6 in 10,000 at 80) and more similar ones less often;
    whatever they propose is confirmed on the full sets.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    features = texts.mapInArrow(
        _features(width), "id long, n_shingles long, digest binary, bands array<long>")
    features = cut_lineage(features, "near-copies")

    classes = features.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("class"))
    classes = cut_lineage(classes, "near-copies")
    firsts = features.join(classes.select("digest", F.col("class").alias("id")), ["digest", "id"])

    bands = firsts.select("id", F.explode("bands").alias("key"), F.lit(1).alias("from_match"), F.lit(1).alias("matches"))
    found = linked_components(bands, texts, width, percent)
    return document_components(features, classes, found)


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the document of smallest id of every group of near-copies; columns unchanged."""
    groups = near_copy_groups(docs, id_col, text_col, width, percent)
    copies = groups.where("id != component_id").select("id").distinct()
    return docs.join(copies, docs[id_col] == copies["id"], "left_anti")
