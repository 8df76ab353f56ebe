"""Build small dump tables with the declared schemas for tests."""

from leadflow.sources.tables import schema_of


def make(spark, name, rows):
    schema = schema_of(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)
