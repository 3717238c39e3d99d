"""Constraint reports on rows built here, including NULLs and exact repeats."""

from frames import frame

from costline.operators import quality


def test_null_check_results_pass_and_repeats_report_once(spark):
    entries = frame(spark, "time_entries", [
        {"entry_id": "neg", "person": "p", "work_date": "2024-01-01", "hours": -1, "kind": "Admin"},
        {"entry_id": "neg", "person": "p", "work_date": "2024-01-01", "hours": -1, "kind": "Admin"},
        {"entry_id": "null_hours", "person": "p", "work_date": "2024-01-01", "kind": "Admin"},
        {"entry_id": "no_job", "person": "p", "work_date": "2024-01-01", "hours": 1},
    ])
    got = sorted((r.key, r.rule) for r in
                 quality.check_violations({"time_entries": entries}).collect())
    assert got == [("neg", "time_entries_hours_check"), ("no_job", "job_entries_need_a_job"),
                   ("null_hours", "not_null:hours")]


def test_enum_and_key_reports(spark):
    jobs = frame(spark, "jobs", [
        {"job_id": "a", "client_name": "c", "stage": "In progress", "crew": "in house"},
        {"job_id": "a", "client_name": "c", "stage": "Completed"},
        {"job_id": "b", "client_name": "c", "stage": "Completed", "crew": None},
    ])
    enums = {(r.key, r.column, r.value) for r in quality.enum_violations({"jobs": jobs}).collect()}
    assert enums == {("a", "stage", "In progress"), ("a", "crew", "in house")}
    keys = [(r.key_columns, r.key_value, r.rows) for r in
            quality.key_violations({"jobs": jobs}).collect()]
    assert keys == [("job_id", "a", 2)]


def test_orphans_over_a_hot_parent(spark):
    jobs = frame(spark, "jobs", [{"job_id": "hot", "client_name": "c"}])
    hot = [{"cost_id": f"h{i}", "job_id": "hot", "category": "Materials", "amount": 1}
           for i in range(20)]
    gone = [{"cost_id": f"g{i}", "job_id": "gone", "category": "Materials", "amount": 1}
            for i in range(10)]
    costs = frame(spark, "job_costs", hot + gone)
    got = quality.orphan_rows({"jobs": jobs, "job_costs": costs}).collect()
    assert {(r.key, r.value) for r in got} == {(f"g{i}", "gone") for i in range(10)}
