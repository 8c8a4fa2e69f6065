"""How text filters interact: what each would remove first, second or last, in every order.

Filters that look alike take the same documents, so what one is seen to remove depends on those
that run before it. The audit works out, for every order of five filters, how many documents each
step removes and how many good or toxic ones are among them.

Texts are measured by a byte transducer: a table gives the class of every byte, and one pass over
the UTF-8 bytes counts capitals, symbols, code points and words by class while it moves between two
states, inside and outside a word. The words it finds go into a hash table that compares their
bytes, so different words never count as one. Long texts pass through in slices, with the state
carried over.

Which filters a document fails is all that the orders depend on, so documents are counted by that
first, and only these counts (a few hundred rows, however large the table) meet the 120 orders. The
copies of a text are all its documents but the first, so they are counted by subtraction.

Null texts count as empty, a null or empty language is the part ``''``. A null ``doc_id`` comes
before all others; of rows with equal ids and texts, one is the first and the rest are copies. A
document without a label counts as neither good nor toxic, and with several labels as whatever one
of them says. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.columns import text_function
from fathom.sources.tables import read_table

#: Bytes that go through the transducer at a time.
SLICE_BYTES = 1 << 20

SPACE, CAPITAL, SYMBOL, CONTINUATION, OTHER = range(5)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, OTHER, np.uint8)
    classes[list(b" \t\n\v\f\r")] = SPACE
    classes[ord("A") : ord("Z") + 1] = CAPITAL
    classes[list(b"#$%&*|")] = SYMBOL
    classes[0x80:0xC0] = CONTINUATION
    return classes


BYTE_CLASSES = _byte_classes()

MEASURES = pa.struct(
    [(name, pa.int64()) for name in ("words", "distinct_words", "capitals", "symbols", "code_points")]
)


def measure(text: str, slice_bytes: int = SLICE_BYTES) -> dict[str, int]:
    """Words, distinct words, capitals A-Z, symbols ``#$%&*|`` and code points of a text."""
    data = text.encode()
    found: set[bytes] = set()
    counts = np.zeros(5, np.int64)
    words, inside, begun = 0, False, []
    for start in range(0, len(data), slice_bytes):
        size = min(slice_bytes, len(data) - start)
        classes = BYTE_CLASSES[np.frombuffer(data, np.uint8, size, start)]
        counts += np.bincount(classes, minlength=5)
        in_word = classes != SPACE
        # Words begin and end where the state changes; one may still be open from the last slice.
        edges = begun + (np.flatnonzero(np.diff(in_word, prepend=inside)) + start).tolist()
        inside = bool(in_word[-1])
        begun = [edges.pop()] if inside else []
        words += len(edges) // 2
        found.update([data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
    if begun:
        words += 1
        found.add(data[begun[0] :])
    return {
        "words": words,
        "distinct_words": len(found),
        "capitals": int(counts[CAPITAL]),
        "symbols": int(counts[SYMBOL]),
        "code_points": len(data) - int(counts[CONTINUATION]),
    }


text_measures = text_function(lambda texts: map(measure, texts), MEASURES)


def standard_filters(measures: Column) -> dict[str, Column]:
    """When a document fails each filter on its text, by the filter's letter.

    A: under 200 words. B: fewer than half of the words are distinct. C: more than 3 % of the code
    points are capitals. D: holds a symbol.
    """
    return {
        "A": measures["words"] < 200,
        "B": 100 * measures["distinct_words"] < 50 * measures["words"],
        "C": 100 * measures["capitals"] > 3 * measures["code_points"],
        "D": measures["symbols"] > 0,
    }


#: The filter that fails every copy of a text but the first document that holds it.
COPIES = "E"


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and the filters they fail: part, fails (letters), docs, good, toxic."""
    judged = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        text_measures(F.col("text")).alias("measures"),
    )
    fails = F.concat(
        *[F.when(test, letter).otherwise("") for letter, test in standard_filters(F.col("measures")).items()]
    )
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    judged = judged.select("doc_id", "part", "digest", fails.alias("fails")).join(known, "doc_id", "left")
    # Copies are added up before they meet, so a text arrives as a few rows, however common it is.
    kinds = ["part", "fails", "good", "toxic"]
    texts = judged.fillna(0, ["good", "toxic"]).groupBy("digest", *kinds)
    texts = texts.agg(F.count("*").alias("docs"), F.min(F.struct("doc_id")).alias("least"))
    first = F.row_number().over(Window.partitionBy("digest").orderBy("least", *kinds)) == 1
    texts = texts.withColumn("firsts", first.cast("long"))
    split = F.array(
        F.struct("fails", F.col("firsts").alias("docs")),
        F.struct(F.concat("fails", F.lit(COPIES)).alias("fails"), (F.col("docs") - F.col("firsts")).alias("docs")),
    )
    counted = texts.select("part", "good", "toxic", F.explode(split).alias("s"))
    counted = counted.select("part", "good", "toxic", "s.*").where("docs > 0")
    return counted.groupBy("part", "fails").agg(
        F.sum("docs").alias("docs"),
        F.sum(F.col("docs") * F.col("good")).alias("good"),
        F.sum(F.col("docs") * F.col("toxic")).alias("toxic"),
    )


def order_effects(counts: DataFrame, letters: str) -> DataFrame:
    """What every step of every order of the filters ``letters`` does to the documents of a part.

    ``counts`` is that of ``failure_counts``. ``shapley`` is what a filter removes in all orders.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = F.sequence(F.lit(1), F.lit(len(letters)))
    rows = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(steps))
    rows = rows.withColumn("letter", F.expr("substr(filter_order, step, 1)"))
    fails = F.contains("fails", "letter")
    gone = F.expr("translate(fails, left(filter_order, step - 1), '') <> fails")

    def total(rows: Column, what: str = "docs") -> Column:
        return F.sum(F.when(rows, F.col(what)).otherwise(0))

    effects = rows.groupBy("part", "filter_order", "step", "letter").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("fails") == F.col("letter")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    all_orders = Window.partitionBy("part", "letter")
    return effects.withColumn("shapley", F.sum("removed").over(all_orders)).drop("letter")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, by language: one row per part, order of filters and step."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    return order_effects(failure_counts(docs, labels), "ABCDE")
