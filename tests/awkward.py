"""Generate a random edge-case fleet from low-cardinality values to force ties, collisions and gaps.

All data is synthetic, including the malformed SQL and unusual logins.
"""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from tests import builders as b

OBJECT_NAMES = [
    "t",
    "T ",
    "a b",
    "ab",
    "x.y",
    "y",
    "Заказ",
    "ЗАКАЗ",
    "订单",
    "it's",
    "p",
    "q",
    "n" * 150,
]
SCHEMA_NAMES = ["dbo"] * 5 + ["DBO ", "x", "Sales"]
OBJECT_KINDS = ["U"] * 5 + ["P"] * 5 + ["V", "V", "FN", "IF", "TF", "TT", "S", "TR"]
COLUMN_NAMES = ["id", "ID ", "name", "a]b", "价格", "amount", "note", "flag"]
INDEX_NAMES = ["pk", "PK ", "uq", "ix", "ix2", "ix3", None]
LOGINS = ["ann", "ann", "ANN ", "bob", "r&d<1>\r", "", " ", None]
SQL_FRAGMENTS = [
    *(
        [
            "EXEC p",
            "exec [q]",
            "dbo.t",
            "x.y",
            "[x.y]",
            "[DBO].[a b]",
            "Sales.[T ]",
            "заказ",
        ]
        * 2
    ),
    *[
        "Sales.gone",
        "other.dbo.t",
        "db..t",
        "@t",
        "t2",
        "[]",
        "[dbo ].ab",
        "[it's]",
        "x. y",
    ],
    *[
        "-- p\n",
        "/* q /* y */",
        "'ab'",
        "'it''s'",
        "WITH (NoLock)",
        "SELECT *",
        "select  *",
    ],
    *["\n", "\n", "\r\n", "\r\r\n", "\t", "🔧", "'", "/*", "["],
]
ERROR_MESSAGES = [
    "",
    "Timeout after 30 s\nat line 4",
    "timeout  after 5 S",
    "no 'a' in 'b''c",
    " \r\nx",
]
DB_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 99]
# Timestamps cluster around midnights, the checkpoint and the period end (minutes from the checkpoint).
ANCHOR_MINUTES = [
    -14 * 1440,
    -9 * 1440,
    -1440,
    0,
    0,
    1440,
    3 * 1440 + 600,
    10 * 1440,
    16 * 1440 - 60,
]
OFFSET_MINUTES = [
    0,
    0,
    0,
    1e-6 / 60,
    -1e-6 / 60,
    0.015,
    15,
    30,
    30 + 1e-6 / 60,
    59.99,
    60,
    -60,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = defaultdict(list)
    db_names = ["shop", "Shop ", "SHOP", "crm", "shop", "shop", "shop", "d" * 51]
    tables["monitored_dbs"] = [
        b.database(n, name, n != 6) for n, name in enumerate(db_names, 1)
    ]
    for db_id in sorted(set(DB_IDS)):
        tables["catalog_types"] += b.data_types(db_id)
        for object_id in range(1, 31):
            # Keep most objects identical across databases so that a majority definition exists.
            is_db_specific = rng.random() < 0.3
            _add_object(
                tables,
                db_id,
                object_id,
                random.Random(f"{seed} {object_id}"),
                rng,
                is_db_specific,
            )
        tables["catalog_objects"] += [
            b.catalog_object(n, f"TT_{n}", "TT", db_id=db_id) for n in (40, 41)
        ]
        tables["catalog_table_types"].append(
            {"db_id": db_id, "object_id": 40, "type_name": "T "}
        )
    tables["trace_events"] = _with_duplicates(
        rng, [_random_event(rng, 3 * n) for n in range(1500)]
    )
    source_names = [
        "a",
        "A",
        "a ",
        "b",
        " b",
        "c",
        "源",
        "s" * 51,
        *(f"s{n}" for n in range(22)),
    ]
    tables["source_settings"] = [_random_source(rng, name) for name in source_names]
    tables["run_log"] = [
        b.logged(
            7 * n,
            rng.choice([1, 1, 1, 2, 3, 4, 77]),
            minutes=_random_minutes(rng),
            **_random_outcome(rng),
        )
        for n in range(300)
    ]
    reports = [
        _random_report(rng, 5 * n, [*source_names[:14], "B", "who", None])
        for n in range(200)
    ]
    tables["run_results"] = _with_duplicates(rng, reports)
    return tables


def _random_minutes(rng) -> float:
    return rng.choice(ANCHOR_MINUTES) + rng.choice(OFFSET_MINUTES)


def _with_duplicates(rng, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _add_object(
    tables, db_id: int, object_id: int, shared_rng, db_rng, is_db_specific: bool
) -> None:
    kind = shared_rng.choice(OBJECT_KINDS)
    name = shared_rng.choice(OBJECT_NAMES)
    schema = shared_rng.choice(SCHEMA_NAMES)
    rng = db_rng if is_db_specific else shared_rng
    if db_rng.random() < 0.9:
        catalog_name = name.upper() if db_rng.random() < 0.1 else name
        tables["catalog_objects"].append(
            b.catalog_object(object_id, catalog_name, kind, schema, db_id=db_id)
        )
    if rng.random() < (0.8 if kind == "TT" else 0.03):
        type_row = {
            "db_id": db_id,
            "object_id": object_id,
            "type_name": rng.choice(OBJECT_NAMES),
        }
        tables["catalog_table_types"].append(type_row)
    if rng.random() < (0.05 if kind in ("U", "TT") else 0.95):
        sql = " ".join(rng.choices(SQL_FRAGMENTS, k=rng.randrange(14)))
        sql = sql.replace(" ", db_rng.choice([" ", " ", " ", "\n", " \t"]), 1)
        definition = None if rng.random() < 0.1 else sql
        tables["catalog_modules"].append(b.module(object_id, definition, db_id))
    if kind in ("U", "V"):
        _add_table_details(tables, db_id, object_id, rng)


def _add_table_details(tables, db_id: int, table_id: int, rng) -> None:
    def add_constraint(object_id, name, kind):
        parent_id = table_id if rng.random() < 0.9 else table_id + 1
        tables["catalog_objects"].append(
            b.catalog_object(object_id, name, kind, parent=parent_id, db_id=db_id)
        )

    for ordinal, name in enumerate(
        rng.sample(COLUMN_NAMES, rng.choice([0, 3, 6, 6, 7, 8])), 1
    ):
        default_id = 100 * table_id + ordinal if rng.random() < 0.25 else None
        column_attrs = {
            "db_id": db_id,
            "num_precision": rng.choice([-1, 10, 10, 24, None]),
            "num_scale": rng.choice([0, 2, None]),
            "is_nullable": rng.random() < 0.5,
            "is_identity": rng.random() < 0.1,
            "default_id": default_id,
        }
        data_type = rng.choice([*b.TYPE_CODES, "unknown"])
        size = rng.choice([-1, 8, 8])
        tables["catalog_columns"].append(
            b.column(table_id, ordinal, name, data_type, size, **column_attrs)
        )
        if default_id:
            add_constraint(default_id, f"df{ordinal}", "D")
            if rng.random() < 0.9:
                expression = rng.choice(
                    ["((0))", "((1))", "('a\r\nb')", "('a\nb')", "", None]
                )
                tables["catalog_modules"].append(
                    b.module(default_id, expression, db_id)
                )
    for ordinal in rng.sample(range(6), rng.randrange(5)):
        name = rng.choice(INDEX_NAMES)
        if rng.random() < 0.95:
            tables["catalog_indexes"].append(b.index(table_id, ordinal, name, db_id))
        key_columns = rng.choice([[], [1], [1], [1, 2], [1, 2], [2, 1], [1, 2, 6]])
        included_columns = rng.choice([[], [], [3], [5, 3]])
        tables["catalog_index_keys"] += b.index_keys(
            table_id, ordinal, key_columns, included_columns, db_id
        )
        for offset, kind in ((20, "PK"), (40, "UQ")):
            if name and rng.random() < 0.2:
                add_constraint(100 * table_id + offset + ordinal, name.upper(), kind)


def _random_event(rng, seq: int) -> dict:
    return b.event(
        seq,
        rng.choice([*OBJECT_NAMES, "t", "t", "t", "", None]),
        rng.choice(["CREATE", "ALTER", "DROP"] * 3 + ["LOGIN"]),
        _random_minutes(rng),
        rng.choice(OBJECT_KINDS),
        db_id=rng.choice([*DB_IDS, 1, None]),
        object_id=rng.choice([None, rng.randrange(1, 31), rng.randrange(1, 400)]),
        event_subclass=rng.choice([0] * 20 + [1, 1, 1, 2, 3, None]),
        server_name=rng.choice(["srv"] * 6 + ["", None]),
        login_name=rng.choice(LOGINS),
        application_name=rng.choice(["editor", "Editor", ' "a",\\\r\nb ', "", None]),
        transaction_id=rng.choice([None, rng.randrange(4), rng.randrange(40)]),
    )


def _random_source(rng, name: str) -> dict:
    ages_seconds = [3599, 3599.1, 3600, 60, 60, 60, -5, 90_000]
    return b.source(
        name,
        rng.choice([None, 1, 1, 2, 3, 4, 5]),
        db_id=rng.choice([*DB_IDS, 7, None]),
        source_type=rng.choice(["database", "w" * 20, "w" * 20 + " "]),
        vcs_path=rng.choice([None, "路" * 200, "p" * 201]),
        is_enabled=rng.random() < 0.85,
        last_update=rng.choice([None, b.at(_random_minutes(rng))]),
        last_change_time=rng.choice(
            [None, datetime(1899, 1, 1), *[b.at(_random_minutes(rng))] * 6]
        ),
        last_success_time=rng.choice(
            [None, *(b.NOW - timedelta(seconds=age) for age in ages_seconds)]
        ),
        is_last_success=rng.choice([None, True, False]),
    )


def _random_outcome(rng) -> dict:
    return {
        "is_success": rng.random() < 0.45,
        "time_use": rng.choice([0, 5, 900, 2**31 - 1]),
        "update_count": rng.choice([0, 0, 3, 2**31 - 1]),
        "error_count": rng.choice([0, 0, 1]),
        "error_desc": rng.choice(ERROR_MESSAGES),
        "last_change_time": rng.choice(
            [datetime(1900, 1, 1), *[b.at(_random_minutes(rng))] * 4]
        ),
    }


def _random_report(rng, seq: int, source_names: list) -> dict:
    outcome = {
        key: None if rng.random() < 0.05 else value
        for key, value in _random_outcome(rng).items()
    }
    return b.report(
        seq, rng.choice(source_names), minutes=_random_minutes(rng), **outcome
    )
