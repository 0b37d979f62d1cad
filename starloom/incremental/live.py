"""Initialize and update all tables that are maintained incrementally from the update feeds."""

from pyspark.sql import DataFrame

from starloom import schemas
from starloom.incremental.customers import CurrentCustomers, CustomerHistory
from starloom.incremental.keys import CustomerKeys, KeyedSales
from starloom.incremental.orders import MonthlyRevenue, OrderLines
from starloom.incremental.products import ProductHistory
from starloom.plans.audit import LoadRun
from starloom.plans.loads import publish_gold
from starloom.schemas import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED
from starloom.sources.warehouse import Layer, Warehouse


class LiveTables:
    """The tables in a warehouse's ``live`` area."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.customers = CurrentCustomers(warehouse)
        self.customer_history = CustomerHistory(warehouse)
        self.customer_keys = CustomerKeys(warehouse)
        self.keyed_sales = KeyedSales(warehouse)
        self.products = ProductHistory(warehouse)
        self.order_lines = OrderLines(warehouse)
        self.monthly_revenue = MonthlyRevenue(warehouse, self.order_lines)

    def start(self) -> None:
        """Reinitialize from the last full load, preserving existing customer surrogate keys."""
        bronze = self._warehouse.bronze
        silver = self._warehouse.silver
        self.customers.store(silver.customers)
        self.customer_history.store(bronze.customers)
        self.customer_keys.store(silver.customers)
        self.keyed_sales.store(silver.sales, self.customer_keys.read())
        self.products.store(bronze.products)
        self.order_lines.store(silver.sales)
        self.monthly_revenue.store()

    def apply(self, feed: str, updates_df: DataFrame) -> None:
        """Idempotently merge one feed's records into every table that depends on it."""
        if feed == CUSTOMER_FEED:
            self.customers.merge(updates_df)
            self.customer_history.merge(updates_df)
            self.customer_keys.merge(updates_df)
            self.keyed_sales.resolve(self.customer_keys.read())
        elif feed == PRODUCT_FEED:
            self.products.merge(updates_df)
        elif feed == SALES_FEED:
            changes = self.order_lines.merge(updates_df)
            self.monthly_revenue.refresh(changes)
        else:
            raise ValueError(f"There is no feed {feed!r}")

    def clean_layer(self) -> Layer:
        """Return silver with customers, products and sales replaced by their merged versions."""
        base_layer = self.customers.overlay(self._warehouse.silver)
        overrides = {schemas.PRODUCTS: self.products, schemas.SALES: self.order_lines}
        return Layer(
            lambda name: (
                overrides[name].read().drop("update_id")
                if name in overrides
                else base_layer[name]
            )
        )

    def publish(self) -> LoadRun:
        """Publish the star schema from the merged rows so that reports reflect the updates."""
        return publish_gold(self._warehouse, clean=self.clean_layer())
