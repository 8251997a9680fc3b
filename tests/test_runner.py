"""The end-to-end run stops at a failing stage and resumes to the clean result."""

import os
import tempfile

import pytest

from cohortlake.plans.runner import StudyRun, stage_done


class Stop(RuntimeError):
    pass


def test_failed_stage_stops_and_rerun_resumes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run_dir = "file:" + tempfile.mkdtemp(prefix="study-run-")

    def fail_at_cdm(stage):
        if stage == "cdm":
            raise Stop(stage)

    with pytest.raises(Stop):
        StudyRun(spark, folder, run_dir, n=10, before_stage=fail_at_cdm).run()
    assert stage_done(spark, run_dir, "staging") and not stage_done(spark, run_dir, "cdm")

    seen = []
    resumed = StudyRun(spark, folder, run_dir, n=10, before_stage=seen.append).run()
    assert seen == ["cdm", "study"]
    clean = StudyRun(spark, folder, "file:" + tempfile.mkdtemp(prefix="study-run-"), n=10).run()
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, clean.collect()))
    counts = dict(resumed.collect())
    assert counts["cohort"] == 10
