WITH prepared AS MATERIALIZED ($prepare_splits)
SELECT test.survey_id, test.risk_level, count(*) AS train_matches, min(train.survey_id) AS first_train_id
FROM prepared AS test JOIN prepared AS train USING ($factors, flood_probability)
WHERE test.split = 'test' AND train.split = 'train'
GROUP BY ALL
