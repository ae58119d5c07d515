import datetime as dt
import os
import tempfile


from mpilake.operators import marts as M
from mpilake.operators import reports as R
from mpilake.plans import jobs

GOLD = ("encounter_id string, diagnosis_code string, diagnosis string, category string, admission_date date, "
        "birth_date date, gender string, mortality int, live_births int")


def test_age_bands_with_gaps(spark):
    as_of = dt.date(2025, 12, 31)
    births = [as_of - dt.timedelta(days=d) for d in [0, 28, 40, 100, 700, int(4.5 * 365.25), 3000, 30000, -5]] + [None]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    age = M.age_years("b", "2025-12-31")
    got = [r[0] for r in df.select(M.age_band(age)).collect()]
    assert got == ["0-28 j", "0-28 j", "29-59 j", "2-11 m", "1-4 ans", "unknown", "5-14 ans", "60 ans et plus", "unknown", "unknown"]


def _events(spark):
    d = dt.date(2024, 3, 1)
    rows = [
        ("e1", "B54", "Paludisme", "Infect", d, d - dt.timedelta(days=10), "female", 1, None),
        ("e2", "B54", "Paludisme", "Infect", d, d - dt.timedelta(days=-3), "male", 0, None),
        ("e3", "O80", "Accouchement", None, d, None, "female", 1, 2),
        ("e4", "b54 ", "Paludisme", None, dt.date(2024, 4, 2), d - dt.timedelta(days=40000), "female", 0, None),
        ("e5", None, None, None, dt.date(2024, 4, 2), None, "female", 0, 1),
        ("e6", "I10", "HTA", "Circ", dt.date(2023, 4, 2), None, "female", 0, None),
    ]
    return spark.createDataFrame(rows, GOLD)


def test_report_tables(spark):
    rows = R.report_filter(_events(spark), "2024-01-01", "2024-12-31")
    head = R.admissions_summary(rows).first()
    assert head["admissions"] == 5 and head["infant_mortality_pct"] == 20.0 and head["maternal_mortality_pct"] == 20.0
    top = [(r["rank"], r["diagnosis_code"], r["n"]) for r in R.top_diagnoses(rows).collect()]
    assert top == [(1, "B54", 2), (2, "O80", 1), (3, "b54 ", 1)]
    heat = {r["diagnosis_code"]: r for r in R.diagnosis_age_heatmap(rows).collect()}
    assert heat["B54"]["d0_28"] == 2 and heat["O80"]["total"] == 1 and heat["O80"]["d0_28"] == 0 and heat["b54 "]["d21549_up"] == 1
    mm = {r["diagnosis_code"]: (r["category"], r["cases"], r["deaths"]) for r in R.morbidity_mortality(rows).collect()}
    assert mm["O80"] == ("Autre", 1, 1)
    mat = {r["month"]: (r["admissions"], r["deliveries"], r["maternal_deaths"], r["live_births"]) for r in R.maternity_monthly(rows).collect()}
    assert mat == {"2024-03": (2, 1, 1, 2), "2024-04": (2, 0, 0, 1), None: (4, 1, 1, 3)}
    female = R.report_filter(_events(spark), "2024-01-01", "2024-12-31", "female").count()
    assert female == 4 and R.report_filter(_events(spark), "2024-01-01", "2024-12-31", "x").count() == 5


def test_report_filter_reaches_the_scan(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="gold-"), "events")
    _events(spark).write.parquet(path)
    df = R.report_filter(spark.read.parquet(path), "2024-01-01", "2024-06-30", "female")
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for predicate in ["IsNotNull(admission_date)", "GreaterThanOrEqual(admission_date,2024-01-01)",
                      "LessThanOrEqual(admission_date,2024-06-30)", "EqualTo(gender,female)"]:
        assert predicate in pushed


def test_stored_gold_prunes_months(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="gold-"), "events")
    stored = M.publish_gold_events(_events(spark), root)
    df = R.report_filter(stored, "2024-03-01", "2024-03-31")
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    partition_filters = [line for line in plan.splitlines() if "PartitionFilters" in line][0]
    assert "admission_month" in partition_filters
    assert sorted(r["encounter_id"] for r in df.collect()) == ["e1", "e2", "e3"]


def test_lab_positivity_of_a_register(spark, tmp_path):
    rows = [
        (1, 7, "Glycemie", "2024-01-02", "positif"),
        (1, 7, "Glycemie", "2024-01-02", "positif"),  # delivered twice
        (2, 7, " Glycemie ", "05/02/2024", "Positif "),
        (3, 8, "Glycemie", None, "douteux"),
        (4, None, "Widal", "2024-03-01", None),
    ]
    table = spark.createDataFrame(rows, "result_id long, patient_id long, exam string, exam_date string, result string")
    table.write.parquet(str(tmp_path / "lab_results.parquet"))
    found = {tuple(r) for r in jobs.lab_positivity(spark, str(tmp_path)).collect()}
    assert found == {("Glycemie", 3, 1, 2, 66.67), ("Widal", 1, 0, 0, 0.0)}


def test_malaria_kpis_of_a_register(spark, tmp_path):
    rows = [
        (1, 7, "rdt", "2024-01-02", "positif", True),
        (2, 8, "RDT ", "03/01/2024", "négatif", True),
        (3, 9, "slide", "2024-02-01", "POSITIF", None),
        (4, 9, "rdt", "31/02/2022", "positif", True),  # an impossible date
    ]
    table = spark.createDataFrame(rows, "test_id long, patient_id long, method string, test_date string, result string, treated boolean")
    table.write.parquet(str(tmp_path / "malaria_tests.parquet"))
    found = {r.month: tuple(r)[1:] for r in jobs.malaria_kpis(spark, str(tmp_path)).collect()}
    assert found == {
        "2024-01": (2, 1, 1, 1, 50.0, 100.0),
        "2024-02": (0, 0, 1, 0, 0.0, 0.0),
        None: (3, 2, 3, 2, 66.67, 66.67),
    }


def test_period_reports_filter_visits_first_and_resolve_nobody(spark, data_dir):
    import os

    from mpilake.plans import jobs

    plan = jobs.report_filter(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "imaging" not in plan and "client_id" not in plan
    lines = plan.splitlines()
    period = next(i for i, line in enumerate(lines) if "Filter" in line and "2024-06-30" in line)
    below = lines[period + 1:period + 3]
    assert any("admission_date" in line and "Relation" in line for line in below), plan
