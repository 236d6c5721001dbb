"""clientele: customer analytics on Spark.

Raw customer, order, payment, ticket and web-event extracts go through bronze,
silver and gold layers into `customer_overview`, one row per account. See
`clientele.jobs` for the reports, `clientele.plans.refresh` for the table-writing
refresh, `clientele.plans.incremental` and `clientele.streaming.jobs` for
incremental and streaming updates.
"""
