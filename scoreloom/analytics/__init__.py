"""College, subject and student analytics that supplement the standard reports."""
