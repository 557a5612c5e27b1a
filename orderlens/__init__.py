"""orderlens: order and sales analytics for a trading company's order system, on Spark.

Reports, checks and bulk loads over twelve raw tables (catalog, customers,
staff, territories, order headers and order lines), written as lazy
DataFrame plans that Catalyst optimises and Spark runs at any scale.

    from orderlens.sources import open_tables
    from orderlens.plans import sales
    db = open_tables(spark, "/data/orders")
    sales.category_sales_for_year(db, 1997).show()
"""

__version__ = "0.1.0"
