"""A file-based dimensional sales warehouse, built with PySpark."""

from starhouse.days import Days
from starhouse.plans.star import LiveStar
from starhouse.session import build_session
from starhouse.sources.file_tree import FolderTree, PackedTree
from starhouse.sources.foreign_tree import ForeignTree
from starhouse.sources.inputs import Inputs
from starhouse.warehouse.loads import Loader, load_from_files
from starhouse.warehouse.store import Warehouse
from starhouse.warehouse.views import publish_lake_views, publish_views

__all__ = [
    "Days",
    "FolderTree",
    "ForeignTree",
    "Inputs",
    "LiveStar",
    "Loader",
    "PackedTree",
    "Warehouse",
    "build_session",
    "load_from_files",
    "publish_lake_views",
    "publish_views",
]
