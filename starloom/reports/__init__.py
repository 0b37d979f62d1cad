"""Business reports on revenue, customers, products and fulfilment."""
