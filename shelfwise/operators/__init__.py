"""Reusable relational operators built from DataFrame primitives."""

from shelfwise.operators.latest import latest_by
from shelfwise.operators.running import running_total
from shelfwise.operators.grid import month_grid, day_grid
from shelfwise.operators.paging import page, top_n

__all__ = ["latest_by", "running_total", "month_grid", "day_grid", "page", "top_n"]
