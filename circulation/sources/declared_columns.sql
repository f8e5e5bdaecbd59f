SELECT *
FROM (VALUES
    ('members', 'member_id', 'key', true, NULL),
    ('members', 'username', 'text', true, 40),
    ('members', 'password_hash', 'digest', true, NULL),
    ('members', 'salt', 'text', false, 36),
    ('members', 'first_name', 'text', true, 30),
    ('members', 'middle_name', 'text', false, 30),
    ('members', 'last_name', 'text', true, 30),
    ('members', 'address_1', 'text', true, 50),
    ('members', 'address_2', 'text', false, 50),
    ('members', 'city', 'text', false, 50),
    ('members', 'postcode', 'text', true, 10),
    ('members', 'dob', 'date', true, NULL),
    ('members', 'email', 'text', false, 100),
    ('members', 'telephone', 'text', false, 20),
    ('members', 'date_joined', 'date', true, NULL),
    ('members', 'date_left', 'date', false, NULL),
    ('catalogue', 'item_id', 'key', true, NULL),
    ('catalogue', 'item_title', 'text', true, 100),
    ('catalogue', 'item_type', 'text', true, 30),
    ('catalogue', 'author', 'text', true, 100),
    ('catalogue', 'year_of_publication', 'date', true, NULL),
    ('catalogue', 'date_added', 'date', true, NULL),
    ('catalogue', 'current_status', 'text', true, 30),
    ('catalogue', 'date_lost_or_removed', 'date', false, NULL),
    ('catalogue', 'isbn_no', 'text', false, 50),
    ('loans', 'loan_id', 'key', true, NULL),
    ('loans', 'member_id', 'id', true, NULL),
    ('loans', 'item_id', 'id', true, NULL),
    ('loans', 'loan_date', 'date', true, NULL),
    ('loans', 'loan_due_date', 'date', false, NULL),
    ('loans', 'loan_return_date', 'date', false, NULL),
    ('overdue_fines', 'fine_id', 'key', true, NULL),
    ('overdue_fines', 'member_id', 'id', true, NULL),
    ('overdue_fines', 'total_overdue_fine', 'money', true, NULL),
    ('overdue_fines', 'fines_paid', 'money', true, NULL),
    ('overdue_fines', 'fines_outstanding', 'money', true, NULL),
    ('repayments', 'repayment_id', 'key', true, NULL),
    ('repayments', 'fine_id', 'id', true, NULL),
    ('repayments', 'repayment_date', 'time', true, NULL),
    ('repayments', 'amount_repaid', 'money', true, NULL),
    ('repayments', 'repayment_method', 'text', true, 10)
) AS declared(target_table, column_name, kind, required, width)
