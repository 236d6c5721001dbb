SELECT customer_id, total_spend, customer_segment FROM overview_segmented
