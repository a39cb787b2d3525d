SELECT business_date, organization_id,
    CASE
        WHEN regexp_matches(label, 'нал|cash') THEN 'cash'
        WHEN regexp_matches(label, 'card|карт|visa|мир') THEN 'card'
        WHEN regexp_matches(label, 'online|онлайн|internet|интернет') THEN 'online'
        WHEN regexp_matches(label, 'yandex|яндекс|delivery|деливери|aggregator|агрегатор') THEN 'aggregator'
        WHEN regexp_matches(label, 'bonus|бонус') THEN 'bonus'
        WHEN regexp_matches(label, '\S') THEN 'other'
        ELSE 'unknown'
    END AS payment_class,
    count(*) AS payments,
    sum(payment_sum)::DECIMAL(18, 2) AS payment_sum,
    sum(if(payment_sum < 0, -payment_sum, 0))::DECIMAL(18, 2) AS paid_back_sum
FROM (SELECT *, lower(payment_type) AS label FROM fact_payments)
GROUP BY ALL
