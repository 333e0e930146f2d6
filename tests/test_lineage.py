"""Column lineage tests on views with known source columns. All SQL here is synthetic."""

import random
from collections import defaultdict

import pytest

from schemaledger.analytics.lineage import build_column_lineage
from tests.builders import column, module, catalog_object

TABLE_COLUMNS = {
    "orders": ["id", "total", "buyer"],
    "sales.Buyers": ["id", "Full Name"],
}
TABLE_COLUMNS |= {"t": ["a", "b"], "u": ["a", "b", "z"]}
FUNCTION_DDL = """
    CREATE FUNCTION due (@buyer decimal(9, 0)) RETURNS TABLE
    AS RETURN (SELECT sum(total) AS due FROM orders WHERE buyer = @buyer)
"""
# Maps each view name to the DDL following that name and the expected source columns of each
# output column. A question mark indicates incomplete lineage.
VIEW_CASES = {
    "aliases": (
        "AS SELECT o.id, o.total AS gross, net = o.total * 0.8, buyer who FROM dbo.orders o",
        {
            "id": "orders.id",
            "gross": "orders.total",
            "net": "orders.total",
            "who": "orders.buyer",
        },
    ),
    "joined": (
        "AS SELECT b.id, concat(b.[Full Name], ', ', o.id) AS label\r\n"
        "FROM orders AS o WITH (NOLOCK) JOIN [sales].[buyers] b ON b.id = o.buyer",
        {"id": "sales.Buyers.id", "label": "orders.id, sales.Buyers.full name"},
    ),
    "noisy": (
        "AS -- SELECT total FROM orders\nSELECT TOP (5) 'total' AS note, /* buyer, */ id "
        "FROM orders WHERE total > 0 ORDER BY buyer",
        {"note": "", "id": "orders.id"},
    ),
    "declared": (
        "(first, second) AS SELECT id, total FROM orders UNION ALL SELECT id, 0 FROM sales.Buyers",
        {"first": "orders.id, sales.Buyers.id", "second": "orders.total"},
    ),
    "starred": (
        "AS SELECT j.*, a.net FROM joined j, aliases a",
        {
            "id": "sales.Buyers.id",
            "label": "orders.id, sales.Buyers.full name",
            "net": "orders.total",
        },
    ),
    "derived": (
        "AS SELECT d.total FROM (SELECT total, id FROM orders) d",
        {"total": "orders.total"},
    ),
    "called": (
        "AS SELECT f.due FROM orders o CROSS APPLY due(o.id) f",
        {"due": "orders.total"},
    ),
    "broken": (
        "AS SELECT g.id, o.gone FROM dbo.gone g, orders o",
        {"id": "?", "gone": "?"},
    ),
    "ring_a": ("AS SELECT id FROM ring_b", {"id": "?"}),
    "ring_b": ("AS SELECT id FROM ring_a", {"id": "?"}),
    "itself": ("AS SELECT id, * FROM itself", {"id": "?"}),
    "renamed": ("AS SELECT d.a FROM (SELECT b AS a FROM t) d", {"a": "t.b"}),
    "common": ("AS WITH c AS (SELECT a AS x FROM t) SELECT x FROM c", {"x": "t.a"}),
    "branches": ("AS SELECT a FROM t UNION ALL SELECT b FROM u", {"a": "t.a, u.b"}),
    "subtracted": ("AS (SELECT a FROM t) EXCEPT (SELECT b FROM u)", {"a": "t.a"}),
    "filtered": ("AS SELECT a FROM t WHERE b IN (SELECT b FROM u)", {"a": "t.a"}),
    "guarded": (
        "AS SELECT * FROM t WHERE EXISTS (SELECT 1 FROM u)",
        {"a": "t.a", "b": "t.b"},
    ),
    "correlated": (
        "AS SELECT (SELECT TOP 1 a + z + s.b FROM t s WHERE b > 0) x FROM u s",
        {"x": "t.a, t.b, u.z"},
    ),
    "chained": (
        "AS WITH t (p, q) AS (SELECT z, 1 FROM u), d AS (SELECT * FROM t) SELECT * FROM d;",
        {"p": "u.z", "q": ""},
    ),
    "recursive": (
        "AS WITH r AS (SELECT a n FROM t UNION ALL SELECT n + z FROM r, u) SELECT n FROM r",
        {"n": "t.a, u.z"},
    ),
    "typed": (
        "AS SELECT cast(a AS nvarchar(max)) x, dateadd(day, 1, convert(date, b)) y FROM t",
        {"x": "t.a", "y": "t.b"},
    ),
    "ambiguous": ("AS SELECT a, z FROM t JOIN u ON t.b = u.b", {"a": "?", "z": "u.z"}),
    "unaligned": (
        "AS SELECT * FROM t UNION SELECT z, a FROM u",
        {"a": "t.a?", "b": "t.b?"},
    ),
}


def collect_column_lineage(make_fleet, views: dict[str, str]) -> list:
    objects = [catalog_object(98, "due", "IF"), catalog_object(99, "encrypted", "V")]
    columns = []
    for table_id, (name, column_names) in enumerate(TABLE_COLUMNS.items()):
        schema, _, table_name = name.rpartition(".")
        objects.append(catalog_object(table_id, table_name, schema=schema or "dbo"))
        columns += [
            column(table_id, ordinal, name) for ordinal, name in enumerate(column_names)
        ]
    numbered_views = list(enumerate(views, 100))
    fleet = make_fleet(
        catalog_objects=[
            *objects,
            *(catalog_object(view_id, name, "V") for view_id, name in numbered_views),
        ],
        catalog_columns=columns,
        catalog_modules=[
            module(98, FUNCTION_DDL),
            module(99, None),
            *(
                module(view_id, f"CREATE VIEW {name} {views[name]}")
                for view_id, name in numbered_views
            ),
        ],
    )
    return build_column_lineage(fleet).collect()


@pytest.fixture(scope="module")
def origins(make_fleet):
    lineage = defaultdict(lambda: defaultdict(list))
    for row in collect_column_lineage(
        make_fleet, {name: text for name, (text, _) in VIEW_CASES.items()}
    ):
        origin = f"{row.table_name}.{row.table_column}" if row.table_name else ""
        lineage[row.view_name][row.view_column].append(
            origin + "?" * (not row.is_complete)
        )
    return lineage


@pytest.mark.parametrize("view", VIEW_CASES)
def test_handwritten_views_resolve_to_source_columns(origins, view):
    actual = {
        name: ", ".join(sorted(columns)) for name, columns in origins[view].items()
    }
    assert actual == VIEW_CASES[view][1]


def test_generated_views_resolve_to_source_columns(make_fleet):
    rng, views = random.Random(8), {}
    depths = {
        t: {c.lower(): {(t, c.lower()): 0} for c in names}
        for t, names in TABLE_COLUMNS.items()
    }
    for view_index in range(25):
        sources = dict(zip("ab", rng.sample(sorted(depths), 2)))
        select_items, view_depths = [], defaultdict(dict)
        for name in ("x", "y", "id"):
            aliases = rng.choice(["a", "ab"])
            column_refs = [
                (alias, rng.choice(sorted(depths[sources[alias]]))) for alias in aliases
            ]
            select_items.append(
                " + ".join(f"{alias}.[{col_name}]" for alias, col_name in column_refs)
                + f" AS {name}"
            )
            for alias, col_name in column_refs:
                for origin, depth in depths[sources[alias]][col_name].items():
                    view_depths[name][origin] = min(
                        depth + 1, view_depths[name].get(origin, depth + 1)
                    )
        views[f"v{view_index}"] = "AS SELECT {} FROM {a} a, {b} b".format(
            ", ".join(select_items), **sources
        )
        depths[f"v{view_index}"] = view_depths

    actual = defaultdict(lambda: defaultdict(dict))
    for row in collect_column_lineage(make_fleet, views):
        actual[row.view_name][row.view_column][
            row.table_name, row.table_column
        ] = row.depth
    assert actual == {view: depths[view] for view in views}
