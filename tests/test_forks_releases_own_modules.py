"""Fork families, a repository's own modules and releases, on rows made up for the tests."""

import pytest

from codeloom.operators import extract, forks
from codeloom.plans import release


def test_families_reach_through_other_repositories(spark):
    rows = [
        ("c1", ["b/x", "a/x", "a/x"]), ("c1", ["a/x", "b/x"]), ("c2", ["b/x", "c/x"]), ("c3", ["c/x", None]), ("c4", ["b/x"]),
        ("c5", ["solo"]), ("c6", []), ("c7", None), ("c8", ["A", "a"]),
    ]
    log = spark.createDataFrame(rows, "commit string, repo_name array<string>")
    got = {r["repo_name"]: tuple(r)[1:] for r in forks.fork_families(log).collect()}
    assert got == {
        "a/x": (1, "b/x", 3), "b/x": (3, "b/x", 3), "c/x": (2, "b/x", 3), "solo": (1, "solo", 1), "A": (1, "A", 2), "a": (1, "A", 2),
    }
    assert forks.fork_families(log.limit(0)).count() == 0


def test_own_modules(spark):
    rows = [
        ("1", "r", "app/main.py", "import utils\nimport numpy\nfrom .models import M"),
        ("1", "r", "app/main.py", "import utils\nimport numpy\nfrom .models import M"),
        ("2", "r", "lib/utils.py", "import app.main, os\nimport lib"),
        ("3", "s", "numpy/core.py", "import numpy\nimport utils\nfrom models import M\nimport core"),
        ("4", "s", "utils.pyx", None),
        ("5", "r", "os/data.txt", None),
    ]
    files = spark.createDataFrame(rows, "id string, sample_repo_name string, sample_path string, content string")
    got = {r["package"]: (r["files"], r["own_files"], r["share"]) for r in extract.own_modules(files).collect()}
    assert got == {
        "utils": (2, 1, 0.5), "numpy": (2, 1, 0.5), "models": (2, 1, 0.5), "app": (1, 1, 1.0), "lib": (1, 1, 1.0), "core": (1, 1, 1.0),
    }


def test_a_release_that_fails_leaves_the_former_in_use(spark, sf_small, tmp_path, monkeypatch):
    folder = str(tmp_path / "site")
    assert release.open_release(spark, folder) == {}
    first = release.publish(spark, sf_small, folder).drop("path").collect()
    before = {name: sorted(t.inputFiles()) for name, t in release.open_release(spark, folder).items()}
    assert set(before) == {"daily_counts", "edges", "vertices", "names"}

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(release.stores, "save_daily_counts", fail)
        with pytest.raises(OSError):
            release.publish(spark, sf_small, folder)
    assert {name: sorted(t.inputFiles()) for name, t in release.open_release(spark, folder).items()} == before

    assert sorted(release.publish(spark, sf_small, folder).drop("path").collect()) == sorted(first)
    after = release.open_release(spark, folder)
    assert all(not set(before[name]) & set(t.inputFiles()) for name, t in after.items())
