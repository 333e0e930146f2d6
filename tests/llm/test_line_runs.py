import random
from os.path import commonprefix

from schemaledger.llm.line_runs import remove_repeated_runs
from schemaledger.llm.suffix_array import build_suffix_array
from tests.builders import configured
from tests.llm.texts import to_multiset

LONG_LINE = "a line that is long enough to count as a run by itself"


def brute_force(
    texts: dict[int, str], min_lines: int, min_chars: int
) -> dict[int, str]:
    seen_suffixes, result = [], {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            run = max(
                (commonprefix([lines[start:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                removed.update(range(start, start + len(run)))
            seen_suffixes.append(lines[start:])
        result[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return result


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    strings = [rng.choices([1, 2], k=rng.randint(1, 14)) for _ in range(25)]
    long_string = rng.choices([1, 2, 3], k=27)
    strings += [
        [1] * 21,
        [2] * 13 + [3],
        long_string,
        long_string,
        long_string[:22] + [9, 9],
        [7] + long_string[3:],
    ]
    segments = [(n // 2, n % 2 * 100, string) for n, string in enumerate(strings)]
    expected = sorted(
        (s[n:], doc, offset + n) for doc, offset, s in segments for n in range(len(s))
    )
    symbols_df = spark.createDataFrame(
        [(doc, pos, suffix[0]) for suffix, doc, pos in expected],
        "doc int, pos int, symbol long",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = build_suffix_array(symbols_df).orderBy("slot").collect()
    assert [(r.slot, r.doc, r.pos) for r in actual] == [
        (n, *e[1:]) for n, e in enumerate(expected)
    ]
    expected_lcp = [
        len(commonprefix([a[0], b[0]])) for a, b in zip(expected, expected[1:])
    ]
    assert [row.lcp for row in actual] == [0, *expected_lcp]


def test_removed_lines_match_brute_force_on_skewed_data(make_docs, spread_out):
    rng = random.Random(2)
    lines = [
        "hot",
        "hot",
        "hot",
        "b",
        "c",
        "d",
        "eeeeeee",
        "ffffff",
        "a long enough line",
    ]
    texts = {
        n: "\n".join(rng.choices([*lines, f"only in {n}"], k=rng.randint(1, 8)))
        for n in range(90)
    }
    result_df = remove_repeated_runs(
        make_docs(texts.items()), min_lines=4, min_chars=12
    )
    assert dict(result_df.select("doc_id", "text").collect()) == brute_force(
        texts, 4, 12
    )


def test_removes_short_runs_only_at_high_document_frequency(make_docs):
    # The notices and replies are synthetic test data.
    boilerplate = ["All rights reserved.", "Read more\nShare"]
    coincidental = ["Thank you.", "| --- | --- |"]
    runs = [run for run in boilerplate + coincidental for _ in range(20)]
    runs += ["See you soon."] * 19
    runs.append("\n".join(f"Sing it again.\nverse {n}" for n in range(25)))
    rows = [(n, f"own {n}\n{run}") for n, run in enumerate(runs)]
    rows.append(rows[runs.index("See you soon.")])
    duplicate_ids = {
        n for n, run in enumerate(runs) if run in boilerplate and n > runs.index(run)
    }
    result = remove_repeated_runs(make_docs(rows)).select("doc_id", "text").collect()
    assert to_multiset(result) == to_multiset(
        (n, f"own {n}" if n in duplicate_ids else text) for n, text in rows
    )


def test_handles_edge_case_rows(make_docs):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        (None, f"{LONG_LINE}\nx\ny\nz"),
        (1, f"own\n\n  {LONG_LINE}\r\n\nend"),
        (2, "x\n\ny\nz\n"),
        (3, "x\ny\nother"),
        *[(4, f"{LONG_LINE}!")] * 2,
        (5, None),
        (6, ""),
        (7, "\n \n"),
        (8, f"{long_text}\n{LONG_LINE}"),
    ]
    docs_df = make_docs(rows)
    result = remove_repeated_runs(
        docs_df.withColumn("n_removed_lines", docs_df.text)
    ).collect()
    assert {row["runs"] for row in result} == {"extra"}
    assert to_multiset(
        (r.doc_id, r.text, r.n_removed_lines, *r.removed_runs) for r in result
    ) == to_multiset(
        [
            (None, f"{LONG_LINE}\nx\ny\nz", 0),
            (1, "own\n\n\nend", 1, (2, 3)),
            (2, "", 4, (0, 4)),
            *((*row, 0) for row in rows[3:-1]),
            (8, long_text, 1, (20_000, 20_001)),
        ]
    )
