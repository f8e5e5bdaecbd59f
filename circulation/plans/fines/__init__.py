"""Jobs for charging fines, posting repayments and producing accounting reports."""
