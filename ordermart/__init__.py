"""ordermart: a retail order warehouse built on Spark.

Source tables are loaded into raw tables, staged, modelled into
dimensions and an order-item fact, checked with declared data-quality
rules and summarised in reports, in full or incrementally. Entry points:
`ordermart.queries` (one function per query) and `ordermart.plans.jobs`
(the scheduled refresh jobs).
"""
