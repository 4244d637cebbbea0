"""Insurance churn: staging, marts, rates, maps and the propensity model."""
