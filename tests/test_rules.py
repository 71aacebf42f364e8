import pytest

from ingestflow.operators.quality import ExpectationFailed
from ingestflow.plans import rules
from tests.compare import assert_same, duck

CASES = [
    (rules.expect_warn, rules.EXPECT_WARN_SQL),
    (rules.expect_drop, rules.EXPECT_DROP_SQL),
    (rules.expect_all, rules.EXPECT_ALL_SQL),
    (rules.check_constraints, rules.CHECK_CONSTRAINTS_SQL),
    (rules.quality_metrics_by_file, rules.QUALITY_METRICS_SQL),
    (rules.rule_failures_by_run, rules.RULE_FAILURES_BY_RUN_SQL),
    (rules.quarantine_rate_by_file, rules.QUARANTINE_RATE_BY_FILE_SQL),
    (rules.observed_fault_rates, rules.OBSERVED_FAULT_RATES_SQL),
    (rules.conditional_functions, rules.CONDITIONAL_FUNCTIONS_SQL),
    (rules.filter_encounters, rules.FILTER_ENCOUNTERS_SQL),
    (rules.parameterized_entity_count, rules.PARAMETERIZED_ENTITY_COUNT_SQL),
    (rules.variable_entity_count, rules.PARAMETERIZED_ENTITY_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_expect_fail_passes_on_clean_patients(spark, sf001):
    assert_same(rules.expect_fail(spark, sf001), duck(sf001), rules.EXPECT_FAIL_SQL)


def test_expect_fail_raises_naming_rule(spark, odd):
    with pytest.raises(ExpectationFailed, match="birthdate_present"):
        rules.expect_fail(spark, odd)


def test_unknown_table_name_is_rejected(spark, sf001):
    import datetime as dt

    with pytest.raises(ValueError):
        rules.entity_count(spark, sf001, "encounters; DROP TABLE x", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))
