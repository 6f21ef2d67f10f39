SELECT md5(concat_ws('|', customer_id, status)) AS orders_bk_hash, * EXCLUDE (o_orderdate),
       'bronze.orders' AS source_data
FROM (
    SELECT o_orderkey AS order_id, o_custkey::VARCHAR AS customer_id,
           CASE WHEN o_orderstatus NOT IN ('4-NOT SPECIFIED', 'N/A', '') THEN lower(o_orderstatus) END AS status,
           CASE WHEN o_orderpriority NOT IN ('4-NOT SPECIFIED', 'N/A', '') THEN upper(o_orderpriority) END AS priority,
           o_totalprice AS total_price, o_orderdate
    FROM orders
)
QUALIFY row_number() OVER (PARTITION BY orders_bk_hash ORDER BY o_orderdate DESC NULLS LAST, order_id DESC) = 1
