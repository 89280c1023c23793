"""Multi-step plans: propagation algorithms, metrics, reports and exports."""
