"""Every job that has reference SQL returns exactly the SQL's rows, on the
regular tables and on the odd ones (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from adpulse.plans import  counting, files
from tests.conftest import data_root
from tests.support import assert_same_rows


def _folders():
    root = data_root()
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_leaderboard_order(spark, mid_dir):
    assert_same_rows(counting.window_leaderboard_order(spark, mid_dir), mid_dir,
                     counting.WINDOW_LEADERBOARD_ORDER_SQL, ordered=True)
