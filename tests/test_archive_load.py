"""Check that archive writes stay parallel when trade dates are skewed. Trades are synthetic."""

from datetime import date, timedelta

from tests.support import append_to_table, message, trade_json
from tradeloom.sources.topics import read_topic_stream
from tradeloom.streaming.archiving import TradeArchive


def test_single_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    log_path = append_to_table(
        tmp_path, "messages", [message(n, trade_json()) for n in range(100)]
    )
    stream = read_topic_stream(spark, log_path).repartition(4)
    trades = TradeArchive(spark, f"{tmp_path}/job").run(stream).trades()
    assert len(trades.inputFiles()) == 4
    assert sorted(row.message_id for row in trades.collect()) == list(range(100))


def test_task_handles_more_date_partitions_than_open_file_limit(spark, tmp_path):
    dates = {n: date(2024, 3, 1) + timedelta(n % 20) for n in range(60)}
    messages = [message(n, trade_json(trade_date=str(day))) for n, day in dates.items()]
    stream = read_topic_stream(spark, append_to_table(tmp_path, "messages", messages))
    trades = TradeArchive(spark, f"{tmp_path}/job").run(stream).trades()
    assert sorted(trades.select("message_id", "trade_date").collect()) == list(
        dates.items()
    )
