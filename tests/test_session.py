"""Session settings that every job relies on."""

from ledgerguard.session import prepare


def test_generated_methods_stay_short_enough_to_be_compiled(spark):
    assert int(prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
