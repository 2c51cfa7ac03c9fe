WITH dated AS (
    SELECT o_custkey AS c_custkey, o_orderstatus, o_orderpriority,
        nullif(o_totalprice, 'NaN') AS price,
        o_orderdate::DATE - DATE '2001-08-01' AS days,
        count(o_orderpriority) OVER (PARTITION BY o_custkey, o_orderpriority) AS n_of_priority
    FROM orders
), features AS (
    SELECT c_custkey,
        count(*) AS all_count,
        sum(coalesce(price, 0)) AS all_sum,
        avg(price) AS all_mean,
        max(price) AS all_max,
        var_samp(price) AS all_var,
        nullif(count(*) FILTER (days >= -90), 0) AS d90_count,
        sum(coalesce(price, 0)) FILTER (days >= -90) AS d90_sum,
        avg(price) FILTER (days >= -90) AS d90_mean,
        max(price) FILTER (days >= -90) AS d90_max,
        nullif(count(*) FILTER (days >= -365), 0) AS d365_count,
        sum(coalesce(price, 0)) FILTER (days >= -365) AS d365_sum,
        avg(price) FILTER (days >= -365) AS d365_mean,
        max(price) FILTER (days >= -365) AS d365_max,
        avg(price) FILTER (o_orderstatus = 'O') AS open_mean,
        max(price) FILTER (o_orderstatus = 'O') AS open_max,
        avg(price) FILTER (o_orderstatus = 'F') AS finished_mean,
        max(price) FILTER (o_orderstatus = 'F') AS finished_max,
        first(o_orderpriority ORDER BY n_of_priority DESC, o_orderpriority) AS priority_mode
    FROM dated
    GROUP BY c_custkey
)
SELECT * FROM (SELECT c_custkey FROM customer) LEFT JOIN features USING (c_custkey)
