"""Water-risk time series per area from rain grids, seasonal forecasts and satellite scenes."""

from rainshed.functions.dates import Period
from rainshed.session import build_session, scratch_scope
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store

__all__ = ["Inputs", "Period", "Store", "build_session", "scratch_scope"]
