"""Timed-word feed jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from brook.plans import timed_words as tw
from tests.oracle import assert_same

CASES = [
    (tw.parse_delimited_lines, tw.PARSE_DELIMITED_LINES_SQL),
    (tw.assign_event_time_watermark, tw.ASSIGN_EVENT_TIME_WATERMARK_SQL),
    (tw.checkpointed_word_sum, tw.CHECKPOINTED_WORD_SUM_SQL),
    (tw.running_reduce, tw.RUNNING_REDUCE_SQL),
    (tw.word_running_top3, tw.WORD_RUNNING_TOP3_SQL),
    (tw.count_window, tw.COUNT_WINDOW_SQL),
    (tw.global_count_window, tw.GLOBAL_COUNT_WINDOW_SQL),
    (tw.event_tumbling_window_keyed, tw.EVENT_TUMBLING_WINDOW_KEYED_SQL),
    (tw.event_tumbling_window_global, tw.EVENT_TUMBLING_WINDOW_GLOBAL_SQL),
    (tw.event_sliding_window, tw.EVENT_SLIDING_WINDOW_SQL),
    (tw.event_session_window, tw.EVENT_SESSION_WINDOW_SQL),
    (tw.window_max, tw.WINDOW_MAX_SQL),
    (tw.window_reduce, tw.WINDOW_REDUCE_SQL),
    (tw.window_apply, tw.WINDOW_APPLY_SQL),
    (tw.top_words_per_window, tw.TOP_WORDS_PER_WINDOW_SQL),
    (tw.late_data_split, tw.LATE_DATA_SPLIT_SQL),
    (tw.late_window_word_sum, tw.LATE_WINDOW_WORD_SUM_SQL),
    (tw.delayed_row_release, tw.DELAYED_ROW_RELEASE_SQL),
    (tw.processing_time_buffer_flush, tw.PROCESSING_TIME_BUFFER_FLUSH_SQL),
    (tw.event_time_buffer_flush, tw.EVENT_TIME_BUFFER_FLUSH_SQL),
    (tw.ttl_word_count, tw.TTL_WORD_COUNT_SQL),
    (tw.partition_by_rule, tw.PARTITION_BY_RULE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_parse_can_fail_on_a_bad_line(spark, sf001):
    good, _ = tw.parse_timed_word_lines(spark, sf001, on_error="fail")
    with pytest.raises(Exception, match="bad line"):
        good.count()


def test_parse_drop_mode_keeps_good_rows(spark, sf001):
    good, bad = tw.parse_timed_word_lines(spark, sf001, on_error="drop")
    assert bad.count() == 0
    assert good.count() == tw.parse_timed_word_lines(spark, sf001)[0].count()
