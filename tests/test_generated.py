"""Generated messages and sequences: ranges, repeatability and the wire format."""

from pyspark.sql import functions as F

from keyflux.functions import payload as P
from keyflux.sources.generated import generate_messages, sequence_events


def test_generated_messages_are_repeatable_and_in_range(spark):
    a = generate_messages(spark, 2000, seed=3)
    b = generate_messages(spark, 2000, seed=3).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("id"), F.max("id"), F.min("quantity"), F.max("quantity"), F.countDistinct("id")).first()
    assert (stats[0], stats[1]) == (1, 9) and stats[4] == 9
    assert 0 <= stats[2] and stats[3] <= 999
    decoded = a.select("id", "quantity", F.explode(P.payload_elements(F.col("value"))).alias("e"))
    assert decoded.where(
        (P.element_id(F.col("e")) != F.col("id")) | (P.element_quantity(F.col("e")) != F.col("quantity"))
    ).count() == 0


def test_sequence_is_inclusive(spark):
    rows = sequence_events(spark, 0, 100).collect()
    assert len(rows) == 101 and {r.key for r in rows} == {1} and rows[-1].value == 100
