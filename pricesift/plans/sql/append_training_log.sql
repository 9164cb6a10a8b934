SELECT entry_no, logged_at, model_type, params, accuracy, f1_score, top1_acc, top3_acc, raw_data_count, model_path
FROM training_runs
