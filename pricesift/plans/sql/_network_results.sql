-- The typed results of the network searches.
SELECT * FROM {{tuning_results}} WHERE model_name = 'mlp'
