"""Column expressions shared by the plans."""

from portolan.functions.dates import written_day
from portolan.functions.ratios import jaccard_ratio, ratio_or_infinity
from portolan.functions.tokens import entry_term_id, line_tokens, token_at, token_tail

__all__ = [
    "entry_term_id",
    "jaccard_ratio",
    "line_tokens",
    "ratio_or_infinity",
    "token_at",
    "token_tail",
    "written_day",
]
