SELECT *
FROM (
    VALUES
        ('totalcover_store', 'totalcover'),
        ('bmrelevant_store', 'bmrelevant'),
        ('precision_store', 'precision'),
        ('writing_time_store', 'writingtime'),
        ('total_page_stay_store', 'totalpagestay')
) AS stores (store_name, metric_type)
