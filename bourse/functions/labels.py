"""Fixed vocabularies: event labels, holiday kinds and signal words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display label of each corporate-event code (Vietnamese, as shown to users).
EVENT_LABELS = {
    "DIV": "Cổ tức tiền mặt",
    "ISS": "Phát hành cổ phiếu",
    "DDIND": "GD nội bộ (cá nhân)",
    "DDINS": "GD nội bộ (tổ chức)",
    "DDRP": "GD nội bộ (liên quan)",
    "AGME": "ĐHĐCĐ thường niên",
    "EGME": "ĐHĐCĐ bất thường",
    "AIS": "Niêm yết thêm",
    "OTHE": "Sự kiện khác",
}

# Lower-case phrases that mark a compensation (swapped) day off in a holiday name.
COMPENSATION_MARKERS = ("nghỉ bù", "hoán đổi", "thay cho")

# Signal words: buy, sell, neutral.
BUY = "Mua"
SELL = "Bán"
NEUTRAL = "Trung tính"


def event_label(code: Column) -> Column:
    """Label of an event code; an unknown code labels itself."""
    mapping = F.create_map(*[F.lit(x) for kv in EVENT_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, code), code)


def is_compensation(lower_name: Column) -> Column:
    """True when a lower-cased holiday name marks a compensation day."""
    cond = F.lit(False)
    for marker in COMPENSATION_MARKERS:
        cond = cond | lower_name.contains(marker)
    return cond
