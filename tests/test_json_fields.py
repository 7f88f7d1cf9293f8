from pyspark.sql import functions as F

from coolcrew.functions.json_fields import parse_object


def test_only_a_single_object_parses(spark):
    # Deliberately corrupted bodies, made up for the test.
    bodies = {
        '{"a":1}': True, ' {"a":{"b":[1,2]}} ': True, "{}": True, '{"a":"x}"}': True, '{"a":1}\n': True,
        '{"a":1}}': False, '{"a":1}{"b":2}': False, '{"a":1} x}': False, '{"a":1},{"b":2}': False,
        '{"a":1}],[{"b":2}': False, '{"a":': False, "[1]": False, "": False, "null": False, '{"a":1},"b":{}': False,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.ok for r in df.select("body", parse_object(F.col("body")).isNotNull().alias("ok")).collect()}
    assert got == bodies
