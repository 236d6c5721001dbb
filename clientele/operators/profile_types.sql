SELECT * FROM (VALUES
    ('customers', 1, 'customer_id', 'string'),
    ('customers', 2, 'first_name', 'string'),
    ('customers', 3, 'last_name', 'string'),
    ('customers', 4, 'email', 'string'),
    ('customers', 5, 'phone', 'string'),
    ('customers', 6, 'state', 'string'),
    ('customers', 7, 'registration_date', 'date'),
    ('customers', 8, 'customer_status', 'string'),
    ('customer_orders', 1, 'order_id', 'string'),
    ('customer_orders', 2, 'customer_id', 'string'),
    ('customer_orders', 3, 'order_date', 'date'),
    ('customer_orders', 4, 'order_amount', 'double'),
    ('customer_orders', 5, 'order_status', 'string'),
    ('payments', 1, 'payment_id', 'string'),
    ('payments', 2, 'order_id', 'string'),
    ('payments', 3, 'payment_date', 'date'),
    ('payments', 4, 'payment_amount', 'double'),
    ('payments', 5, 'payment_status', 'string'),
    ('support_tickets', 1, 'ticket_id', 'string'),
    ('support_tickets', 2, 'customer_id', 'string'),
    ('support_tickets', 3, 'ticket_date', 'date'),
    ('support_tickets', 4, 'category', 'string'),
    ('support_tickets', 5, 'ticket_status', 'string'),
    ('web_events', 1, 'event_id', 'string'),
    ('web_events', 2, 'customer_id', 'string'),
    ('web_events', 3, 'event_date', 'date'),
    ('web_events', 4, 'event_type', 'string'),
    ('web_events', 5, 'channel', 'string')
) v(table_name, position, column_name, data_type)
