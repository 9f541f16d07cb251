"""The command line runs the scheduled jobs end to end."""

from __future__ import annotations

import os

from shelfflow.cli import main


def test_capture_twice_then_export(spark, small_dir, scratch):
    history = os.path.join(scratch, "history")
    first = main(["capture", "--landed", small_dir, "--history", history], spark)
    again = main(["capture", "--landed", small_dir, "--history", history], spark)
    assert first["appended"] > 0 and again["appended"] == 0
    out = main(["export-week", "--landed", small_dir, "--out", scratch, "--run-date", "2019-10-22"], spark)
    assert os.path.basename(out["file"]) == "2019-w43-filled_holds.csv"
    flows = main(["export-flows", "--landed", small_dir, "--out", os.path.join(scratch, "data.csv"), "--by", "code"], spark)
    assert os.path.exists(flows["file"])


def test_exports_from_a_written_history_agree(spark, small_dir, scratch):
    history = os.path.join(scratch, "history")
    main(["capture", "--landed", small_dir, "--history", history], spark)
    lookups = os.path.join(scratch, "lookups")
    os.makedirs(lookups)
    # This folder holds no landed polls, only the names of locations.
    spark.read.parquet(f"{small_dir}/locations.parquet").write.parquet(f"{lookups}/locations.parquet")
    files = [os.path.join(scratch, name) for name in ("landed.csv", "stored.csv")]
    main(["export-flows", "--landed", small_dir, "--out", files[0]], spark)
    main(["export-flows", "--landed", lookups, "--history", history, "--out", files[1]], spark)
    landed, stored = (sorted(open(f, encoding="utf-8").readlines()) for f in files)
    assert len(landed) > 1 and landed == stored


def test_upkeep_of_a_written_history(spark, small_dir, scratch, monkeypatch):
    history, polls = os.path.join(scratch, "history"), os.path.join(scratch, "polls")
    assert main(["adopt", "--landed", small_dir, "--history", history], spark)["appended"] > 0
    assert main(["maintain", "--landed", small_dir, "--history", history], spark) == {"corrected": 0}
    assert len(main(["land-exports", "--exports", small_dir, "--polls", polls], spark)["landed"]) > 30
    assert main(["capture", "--polls", polls, "--history", history], spark)["appended"] > 0
    assert main(["forget-patrons", "--polls", polls, "--history", history], spark) == {"to_delete": []}
    monkeypatch.setenv("SHELFFLOW_SALT", "made up")
    published = main(["publish", "--history", history, "--out", os.path.join(scratch, "published")], spark)["published"]
    assert os.path.isdir(published)
