from collections import defaultdict

import pytest

from schemaledger.model import OBJECT_KEY
from schemaledger.plans import capture


def test_pages_respect_size_limit_and_concatenate_to_full_trail(
    spark, spread_out, awkward_dir
):
    pages_by_object = defaultdict(list)
    paged_df = capture.paged_audit_trail(spark, awkward_dir, page_events=2)
    for page in sorted(paged_df.collect(), key=lambda row: row.page_no):
        pages_by_object[tuple(page[name] for name in OBJECT_KEY)].append(page)
    trails = capture.audit_trail(spark, awkward_dir).collect()

    assert (
        len(pages_by_object) == len(trails)
        and max(map(len, pages_by_object.values())) > 2
    )
    for trail in trails:
        trail_pages = pages_by_object[tuple(trail[name] for name in OBJECT_KEY)]
        assert [page.page_no for page in trail_pages] == list(
            range(1, len(trail_pages) + 1)
        )
        assert max(page.line_count for page in trail_pages) <= 2
        assert "".join(page.operation_text for page in trail_pages) == (
            trail.operation_text or ""
        )


def test_rejects_zero_page_size(spark, awkward_dir):
    with pytest.raises(ValueError, match="page_events"):
        capture.paged_audit_trail(spark, awkward_dir, page_events=0)
