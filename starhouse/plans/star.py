"""The star schema interface used by reports, and an implementation that needs no persisted warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starhouse.operators.joins import lookup_join
from starhouse.operators.versions import get_latest_per_key
from starhouse.plans.attributes import (
    GEOGRAPHY_ATTRIBUTES,
    with_lookup_attributes,
    get_source_columns,
    with_code_names,
    with_geography,
)
from starhouse.plans.dimensions import (
    CUSTOMER,
    SUPPLIER,
    VERSION_ORDER,
    Dimension,
    get_member_rows,
)
from starhouse.plans.sales import (
    compute_order_totals,
    get_sales_lines,
    with_dimension_version,
)
from starhouse.session import materialize
from starhouse.sources.inputs import Inputs

SALE_COLUMNS = ("order_id", "order_date", "line_count", "total_quantity", "revenue")


class Star(ABC):
    """Interface for querying sales with their point-in-time dimension attributes.

    If a sale has no matching member or version, all attributes of that dimension are null, including its id.
    """

    @abstractmethod
    def orders(self, *customer_attributes: str) -> DataFrame:
        """Return one row per order with sales: :data:`SALE_COLUMNS` and the requested customer attributes."""

    @abstractmethod
    def lines(
        self, item: Sequence[str] = (), supplier: Sequence[str] = ()
    ) -> DataFrame:
        """Return sales by order line: :data:`SALE_COLUMNS` and the requested item and supplier attributes."""

    @abstractmethod
    def line_rows(self) -> int:
        """Estimate the row count of :meth:`lines` without running a join, for sizing downstream work."""

    @abstractmethod
    def items(self, *attributes: str) -> DataFrame:
        """Return ``stock_item_id`` and the requested attributes of each item."""

    @abstractmethod
    def active_customers(self, *attributes: str) -> DataFrame:
        """Return ``customer_id`` and the requested attributes of each customer's active version."""


@dataclass(frozen=True)
class LiveStar(Star):
    """A star schema computed directly from the raw inputs.

    The version lookup returns the attributes themselves, so no surrogate keys are assigned and nothing is written.
    """

    inputs: Inputs

    def orders(self, *customer_attributes: str) -> DataFrame:
        if not customer_attributes:
            return compute_order_totals(self.inputs).select(*SALE_COLUMNS)
        orders = compute_order_totals(self.inputs, CUSTOMER.id)
        return self._with_attributes(orders, CUSTOMER, customer_attributes).select(
            *SALE_COLUMNS, *customer_attributes
        )

    def lines(
        self, item: Sequence[str] = (), supplier: Sequence[str] = ()
    ) -> DataFrame:
        items = with_code_names(self.inputs["stock_items"], self.inputs, item)
        lines = get_sales_lines(self.inputs).withColumnRenamed("stock_item_id", "_item")
        lines = lookup_join(
            lines,
            items,
            {"_item": "stock_item_id"},
            {name: name for name in [*item, SUPPLIER.id]},
        )
        if supplier:
            lines = self._with_attributes(lines, SUPPLIER, supplier)
        return lines.select(*SALE_COLUMNS, *item, *supplier)

    def line_rows(self) -> int:
        return self.inputs["sales_order_lines"].count()

    def items(self, *attributes: str) -> DataFrame:
        return with_code_names(
            self.inputs["stock_items"], self.inputs, attributes
        ).select("stock_item_id", *attributes)

    def active_customers(self, *attributes: str) -> DataFrame:
        active_versions = get_latest_per_key(
            get_member_rows(self.inputs, CUSTOMER), [CUSTOMER.id], VERSION_ORDER
        )
        return with_lookup_attributes(active_versions, self.inputs, attributes).select(
            CUSTOMER.id, *attributes
        )

    def _with_attributes(
        self, sales: DataFrame, dimension: Dimension, attributes: Sequence[str]
    ) -> DataFrame:
        """Add point-in-time dimension attributes to ``sales``.

        Geography lookups require shuffles and run once per version. Codes are resolved to names after the join
        to sales, which keeps the rows narrow.
        """
        geography_columns = [
            name for name in attributes if name in GEOGRAPHY_ATTRIBUTES
        ]
        lookup_columns = [
            *get_source_columns(
                [name for name in attributes if name not in geography_columns]
            ),
            *geography_columns,
        ]
        versions = get_member_rows(self.inputs, dimension)
        if geography_columns:
            required_columns = dict.fromkeys(
                [
                    dimension.id,
                    *VERSION_ORDER,
                    "load_date",
                    "from_snapshot",
                    *lookup_columns,
                ]
            )
            versions = materialize(
                with_geography(
                    versions, self.inputs, geography_columns, "load_date"
                ).select(*required_columns)
            )
        column_mapping = {name: name for name in lookup_columns}
        joined_df = with_dimension_version(
            sales,
            versions,
            dimension.id,
            VERSION_ORDER,
            column_mapping,
            self.inputs.cutoff,
        )
        return with_code_names(joined_df, self.inputs, attributes)
