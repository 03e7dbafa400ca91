"""Reading physical plans the way a user does: through ``explain``."""

from __future__ import annotations

import io
from contextlib import redirect_stdout


def plan_text(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
