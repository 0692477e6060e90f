"""Column-expression helpers shared by the operators."""

from auditlake.functions.expressions import (
    percent_text,
    round_half_even,
    safe_rate,
    sigmoid,
    split_hash,
    trim_ws,
)
