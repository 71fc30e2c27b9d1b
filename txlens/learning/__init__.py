"""Models trained on the transfer history: fraud scoring, anomaly detection, segmentation and spending estimation."""
