"""Reports on profit, customers, products and shipping.

Each report takes an ``orders`` or ``lines`` DataFrame with a parsed ``order_date``, its ``year`` and rounded
``profit``. Both the stored fact tables and the views of :class:`salesmart.plans.shop.Shop` provide these columns.
"""
