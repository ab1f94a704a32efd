from playmart.schemas.warehouse import FACT_LISTENS
from tests.helpers import rows
from tests.volume.plays import JANUARY, ONE_PASS_LIMIT, plays


def test_random_ids_are_compressed_on_disk(spark, tables):
    facts = plays(spark).selectExpr(
        "session_id AS listen_id", "track_id", "20240101 AS date_key"
    )
    table = tables[FACT_LISTENS]
    table.append(facts, JANUARY)
    assert sum(table.path.data_files()) < 0.6 * ONE_PASS_LIMIT
    assert rows(table.read(), *facts.columns) == rows(facts)
