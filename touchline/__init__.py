"""Football feed warehouse and analytics on PySpark."""

from touchline.dataset import Dataset
from touchline.session import build_session
from touchline.sources.warehouse import Warehouse

__all__ = ["Dataset", "Warehouse", "build_session"]
