-- One row per history entry of each voucher.
SELECT giftvoucher_id, gift_code, unnest(history, recursive := true) FROM gift_vouchers
