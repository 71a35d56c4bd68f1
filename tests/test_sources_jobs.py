import tempfile
from collections import Counter

import pytest
from passcast.plans import marts


def scratch():
    return tempfile.mkdtemp(prefix="passcast-t-")


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def replay(rows):
    """Python replay of the landing-folder watcher, for checking."""
    listings = {}
    for r in rows:
        listings.setdefault((r.source_dir, r.listed_at), set())
        if r.file_name.endswith(".csv"):
            listings[(r.source_dir, r.listed_at)].add((r.file_name, r.modified_at))
    last, out = {}, set()
    for (d, t) in sorted(listings):
        fp = frozenset(listings[(d, t)])
        if not fp:
            continue
        if last.get(d) != fp:
            newest = max(m for _, m in fp)
            name = min(f for f, m in fp if m == newest)
            out.add((d, t, name, len({f for f, _ in fp})))
            last[d] = fp
    return out


def test_analysis_report_writes_every_step(spark, data_root):
    import glob
    import os

    from passcast.plans import relevance
    out = scratch()
    ranking = relevance.analysis_report(spark, f"{data_root}/sf0.001", out).collect()
    assert sorted(r["rank"] for r in ranking) == list(range(1, 11))
    runs = glob.glob(f"{out}/run=*")
    assert len(runs) == 1
    steps = {os.path.basename(p) for p in glob.glob(f"{runs[0]}/*")}
    assert steps == {"table_shapes", "sentinel_audit", "duplicate_rows", "orphan_rows",
                     "null_profile", "report_features", "reconcile_builds",
                     "describe_features", "combined_ranking"}
