"""Links that made-up pages declare, resolved as browsers do."""

from __future__ import annotations

from urllib.parse import urljoin

from pegwatch.llm import url_filter


def test_relative_targets_are_resolved(spark):
    targets = ["page.html", "//other.org/x", "/top?a=1", "../up/b", "./c/", "..", "../../../d", "?q=http://z", "https://far.net/e", "a/./b/../f"]
    bases = ["https://site.org/one/two/three.html?x#y", "http://bare.org"]
    rows = [(base, f'<link rel="canonical" href="{target}">', urljoin(base, target)) for base in bases for target in targets]
    rows.append((bases[0], '<meta http-equiv="refresh" content="0; url=next.html">', "https://site.org/one/two/next.html"))
    found = url_filter.declared_links(spark.createDataFrame([r[:2] for r in rows], "url string, html string")).collect()
    assert sorted((r.from_url, r.to_url) for r in found) == sorted((r[0], r[2]) for r in rows)
    odd = [(bases[0], "<p>none</p>"), ("nothing", rows[0][1]), (None, rows[0][1]), (bases[0], '<link rel="canonical" href="mailto:a">')]
    assert url_filter.declared_links(spark.createDataFrame(odd, "url string, html string")).count() == 0
