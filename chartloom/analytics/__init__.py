"""Reports on scheduling, visits, coverage, labs, prescribing, referrals and the patient population."""
