"""Physical plans: filters reach the scan, no row-at-a-time Python, no single-partition windows."""

import pytest

from clinicflow.plans import  reminders, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reminder_window_prunes_slot_scan(spark, small_dir):
    plan = _plan(reminders.due_reminders(spark, small_dir))
    assert "PushedFilters: [IsNotNull(heure_debut), IsNotNull(date_creneau), Or(And(GreaterThanOrEqual(date_creneau" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_the_json_check_uses_python(spark, small_dir):
    plan = _plan(reports.log_details_extract(spark, small_dir))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.notification_backlog(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,type:string,lue:boolean,created_at:timestamp_ntz>" in plan
