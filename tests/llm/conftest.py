import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) rows.

    Extra columns are added whose names collide with the operators' internal columns.
    """
    colliding_columns = (
        "doc row spans runs pos count rank path tile start length fold group".split()
    )

    def build_docs(rows):
        docs_df = spark.createDataFrame(
            list(rows), "doc_id long, text string"
        ).coalesce(3)
        return docs_df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in colliding_columns)
        )

    return build_docs
