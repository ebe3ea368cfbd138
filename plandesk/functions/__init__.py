"""Column expressions shared by the operators."""

from plandesk.functions.fiscal import (
    fiscal_fields,
    fiscal_year_start,
    split_week_fields,
)
from plandesk.functions.numeric import month_index, ratio_or_null, round_half_up
