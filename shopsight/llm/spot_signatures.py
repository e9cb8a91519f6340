"""Document fingerprints from spot signatures.

A signature is a common word and the chain of content words that follows it.
A text's fingerprint is its set of signatures, written as sorted hashes, and
two texts are as alike as the Jaccard similarity of their sets.  Documents
that are alike are found by comparing only sets of similar length that share
one of their rarest signatures.

Defined cases: a null text is empty, its fingerprint is the empty string, and
two empty fingerprints are fully alike; a text with content but no common word
has one signature, made of all its words; equal texts have equal fingerprints.
"""

from __future__ import annotations

import math
import re
from collections import OrderedDict

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.common import text_slices
from shopsight.session import ship_package

#: Common words of English, German, French and Spanish that anchor a chain.
ANCHORS = frozenset(
    "the of and to a in is that for was with as on be by this are or it an "
    "der die das und den von zu mit ist im des ein eine dem nicht auf "
    "le la les du et en un une que qui dans pour est par sur "
    "el los las y se con por su del al una".split()
)
#: Content words in a chain; the last chain of a text may be shorter.
CHAIN = 2
#: Hex digits of a signature's hash.
DIGITS = 8
#: Fingerprints that a process remembers, since neighbouring rows often hold the same text.
REMEMBERED = 16_384

_words = re.compile(r"[^\W_]+").findall
_known: OrderedDict[bytes, str] = OrderedDict()


def signatures(text: str) -> set[str]:
    """The chains of a text, each as its words joined by blanks."""
    content: list[str] = []
    anchors = []
    for word in _words(text.lower()):
        if word in ANCHORS:
            anchors.append((word, len(content)))
        else:
            content.append(word)
    found = {" ".join((word, *content[at : at + CHAIN])) for word, at in anchors if at < len(content)}
    return found or ({" ".join(content)} if content else {" ".join(a for a, _ in anchors)} if anchors else set())


def fingerprint(text: str) -> str:
    """Sorted hashes of a text's signatures in hex; remembered under a digest of the text."""
    key = xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"))
    if (known := _known.get(key)) is None:
        known = "".join(sorted({f"{xxhash.xxh32_intdigest(s.encode('utf-8', 'surrogatepass')):08x}" for s in signatures(text)}))
        _known[key] = known
        if len(_known) > REMEMBERED:
            _known.popitem(last=False)
    return known


def likeness(a: str, b: str, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; 0 without comparing where their lengths rule out ``least``."""
    if a == b:
        return 1.0
    if not a or not b or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    first, second = ({x[i : i + DIGITS] for i in range(0, len(x), DIGITS)} for x in (a, b))
    both = len(first & second)
    return both / (len(first) + len(second) - both)


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of each text."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t) for part in text_slices(texts) for t in part], pa.string())

    return F.arrow_udf(fingerprints, "string")(text)


def likeness_column(a: Column, b: Column, least: float = 0.0) -> Column:
    """The likeness of two columns of fingerprints."""

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x.as_py() or "", y.as_py() or "", least) for x, y in zip(a, b)], pa.float64())

    return F.arrow_udf(compare, "double")(a, b)


def similar_documents(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Membership (doc_id, class_id) and links (class_a, class_b, likeness) of documents that are alike.

    A class holds the documents with one fingerprint and is named by its
    smallest doc_id.  Sets are partitioned by length so that only sets that
    can reach ``least`` meet, and a pair is compared when it shares one of the
    signatures that are rarest over all classes, enough of them that no pair
    is lost.
    """
    ship_package(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint_column(F.col("text")).alias("fingerprint")).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    size = (F.length("fingerprint") / DIGITS).cast("int")
    single = classes.where(F.col("fingerprint") != "").select("class_id", size.alias("size"), F.explode(F.expr(f"regexp_extract_all(fingerprint, '.{{{DIGITS}}}', 0)")).alias("signature"))
    common = single.groupBy("signature").agg(F.count("*").alias("n"))
    ranked = single.join(common, "signature").groupBy("class_id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "signature"))).alias("s"))
    needed = F.col("size") - F.ceil(F.col("size") * least).cast("int") + 1
    rare = ranked.select("class_id", "size", F.explode(F.slice("s", F.lit(1), needed)).alias("s")).where("s.n > 1").select("class_id", "size", "s.signature")
    band = F.floor(F.log(F.col("size").cast("double")) / -math.log(least)).cast("int")
    left = rare.select(F.col("class_id").alias("class_a"), F.col("size").alias("size_a"), "signature", band.alias("band"))
    right = rare.select(F.col("class_id").alias("class_b"), F.col("size").alias("size_b"), "signature", F.explode(F.array(band - 1, band, band + 1)).alias("band"))
    near = (F.col("class_a") < F.col("class_b")) & (F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * least)
    pairs = left.join(right, ["signature", "band"]).where(near).select("class_a", "class_b").distinct()
    of = lambda side: classes.select(F.col("class_id").alias(f"class_{side}"), F.col("fingerprint").alias(f"fingerprint_{side}"))
    compared = pairs.join(of("a"), "class_a").join(of("b"), "class_b").withColumn("likeness", likeness_column(F.col("fingerprint_a"), F.col("fingerprint_b"), least))
    return marked.join(classes, "fingerprint").select("doc_id", "class_id"), compared.where(F.col("likeness") >= least).select("class_a", "class_b", "likeness")


def compare_texts(rows: DataFrame) -> DataFrame:
    """Fingerprints of text and edited_text, and the likeness of text to edited_text and to next_text.

    Other columns stay; the three texts go.
    """
    ship_package(rows.sparkSession)
    marked = rows.withColumns({
        "fingerprint": fingerprint_column(F.col("text")),
        "edited_fingerprint": fingerprint_column(F.col("edited_text")),
        "next_fingerprint": fingerprint_column(F.col("next_text")),
    }).drop("text", "edited_text", "next_text")
    return marked.withColumns({
        "near_edited": likeness_column(F.col("fingerprint"), F.col("edited_fingerprint")),
        "near_next": likeness_column(F.col("fingerprint"), F.col("next_fingerprint")),
    }).drop("next_fingerprint")
