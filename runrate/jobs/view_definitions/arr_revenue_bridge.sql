SELECT
    month_start,
    zeroifnull(lag(closing.arr) OVER (ORDER BY month_start)) AS beg_arr,
    movements.* EXCEPT (month_start),
    closing.arr AS end_arr
FROM {schema}.arr_change AS movements
LEFT JOIN {schema}.arr AS closing USING (month_start)
ORDER BY month_start
